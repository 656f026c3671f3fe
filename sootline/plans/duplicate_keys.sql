-- Station and stamp pairs held by two or more rows.
SELECT stationName, collected_at, sum(copies) AS n_rows, count(*) AS n_distinct
FROM (
  SELECT stationName, mangName, sidoName, dataTime, so2Value, coValue, o3Value, no2Value, pm10Value, pm10Value24, pm25Value, pm25Value24, khaiValue, khaiGrade, so2Grade, coGrade, o3Grade, no2Grade, pm10Grade, pm25Grade, pm10Grade1h, pm25Grade1h, so2Flag, coFlag, o3Flag, no2Flag, pm10Flag, pm25Flag, collected_at, count(*) AS copies
  FROM readings
  WHERE collected_at IS NOT NULL
  GROUP BY ALL
)
GROUP BY stationName, collected_at
HAVING sum(copies) >= 2
