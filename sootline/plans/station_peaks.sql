-- Top 10 stations by all-time numeric maximum PM2.5.
SELECT sidoName AS region, stationName AS station,
  max(CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END) AS max_pm25,
  max(CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END) AS max_pm10,
  max(CASE WHEN regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(no2Value AS DOUBLE) END) AS max_no2,
  max(CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(o3Value AS DOUBLE) END) AS max_o3
FROM readings
GROUP BY sidoName, stationName
ORDER BY max_pm25 DESC NULLS LAST, region, station
LIMIT 10
