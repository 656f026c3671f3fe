-- Mean PM2.5 per region over the trailing 24 hours of stamps (text-ordered stamps).
WITH v AS (
  SELECT sidoName AS region,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END AS avg_pm25
  FROM readings
  WHERE pm25Value IS NOT NULL AND collected_at >= (
    SELECT strftime(max(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) - INTERVAL 24 HOUR, '%Y-%m-%d %H:%M:%S')
    FROM readings WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  ) AND (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
), s AS (
  SELECT region,
    sum(avg_pm25) AS avg_pm25_s, count(avg_pm25) AS avg_pm25_n, count(*) AS n
  FROM v
  GROUP BY region
)
SELECT region,
  CASE WHEN avg_pm25_n > 0 THEN sign(avg_pm25_s) * ((abs(avg_pm25_s) * 200 + avg_pm25_n * 1000000) // (2 * avg_pm25_n * 1000000)) / 100 END AS avg_pm25, n
FROM s
ORDER BY avg_pm25 DESC NULLS LAST, region
