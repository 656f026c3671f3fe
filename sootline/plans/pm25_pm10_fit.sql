-- Per region, least-squares PM2.5 = slope * PM10 + intercept over complete rows.
WITH v AS (
  SELECT sidoName AS region, CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS x, CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS y
  FROM readings
  WHERE regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?')
), s AS (
  SELECT region, count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
    avg(x) AS ax, avg(y) AS ay
  FROM v GROUP BY region
)
SELECT region, n,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN ay - (sxy / sxx) * ax END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s
