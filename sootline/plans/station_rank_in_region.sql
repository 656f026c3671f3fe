-- Stations ranked within their region by all-time mean PM2.5.
WITH s AS (
  SELECT sidoName AS region, stationName AS station,
    sum(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS s, count(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(CAST(pm25Value AS DECIMAL(28,6)) * 1000000 AS HUGEINT) END) AS n
  FROM readings
  GROUP BY 1, 2
), m AS (
  SELECT region, station, CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / 1000000 / n END AS mean_pm25, n AS n_pm25 FROM s
)
SELECT region, station, mean_pm25, n_pm25,
  CASE WHEN mean_pm25 IS NOT NULL THEN CAST(rank() OVER (PARTITION BY region ORDER BY mean_pm25 DESC NULLS LAST) AS INTEGER) END AS region_rank
FROM m
