-- Readings with PM10 but no PM2.5 value, with PM2.5 estimated from the region's least-squares line.
WITH v AS (
  SELECT sidoName, stationName, collected_at, pm25Value,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS y
  FROM readings
), fit AS (
  SELECT sidoName, count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, avg(x) AS ax, avg(y) AS ay
  FROM v WHERE x IS NOT NULL AND y IS NOT NULL
  GROUP BY sidoName
), line AS (
  SELECT sidoName,
    CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
    CASE WHEN n >= 2 AND sxx > 0 THEN ay - (sxy / sxx) * ax END AS intercept
  FROM fit
)
SELECT v.sidoName AS region, v.stationName AS station, v.collected_at, v.pm25Value AS pm25_raw, v.x AS pm10,
  line.slope * v.x + line.intercept AS pm25_estimate
FROM v LEFT JOIN line ON v.sidoName = line.sidoName
WHERE v.x IS NOT NULL AND v.y IS NULL
