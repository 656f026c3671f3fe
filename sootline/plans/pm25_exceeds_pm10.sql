-- Per region, rows with both PM values and rows where PM2.5 exceeds PM10.
WITH v AS (
  SELECT sidoName AS region, CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS pm10, CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS pm25 FROM readings
), s AS (
  SELECT region,
    count(*) FILTER (WHERE pm10 IS NOT NULL AND pm25 IS NOT NULL) AS n_both,
    count(*) FILTER (WHERE pm10 IS NOT NULL AND pm25 IS NOT NULL AND pm25 > pm10) AS n_exceeds
  FROM v GROUP BY region
)
SELECT region, n_both, n_exceeds, CASE WHEN n_both > 0 THEN n_exceeds / n_both END AS share FROM s
