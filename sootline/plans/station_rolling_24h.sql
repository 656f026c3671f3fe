-- Per station and poll, trailing 24-hour PM means over the station's own rows.
WITH p AS (
  SELECT sidoName AS region, stationName AS station, collected_at,
    epoch(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) AS t,
    sum(CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS s10, count(CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm10Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS n10,
    sum(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS s25, count(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS n25
  FROM readings
  WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  GROUP BY 1, 2, 3
), r AS (
  SELECT region, station, collected_at,
    sum(s10) OVER w AS s10, sum(n10) OVER w AS n10, sum(s25) OVER w AS s25, sum(n25) OVER w AS n25
  FROM p
  WINDOW w AS (PARTITION BY region, station ORDER BY t RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
)
SELECT region, station, collected_at,
  CASE WHEN n10 > 0 THEN CAST(s10 AS DOUBLE) / 1000000 / n10 END AS mean_pm10,
  CASE WHEN n25 > 0 THEN CAST(s25 AS DOUBLE) / 1000000 / n25 END AS mean_pm25,
  CAST(n10 AS BIGINT) AS n_pm10, CAST(n25 AS BIGINT) AS n_pm25
FROM r
