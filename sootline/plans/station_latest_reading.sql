-- Each station's own most recent row.
SELECT stationName, mangName, sidoName, dataTime, so2Value, coValue, o3Value, no2Value, pm10Value, pm10Value24, pm25Value, pm25Value24, khaiValue, khaiGrade, so2Grade, coGrade, o3Grade, no2Grade, pm10Grade, pm25Grade, pm10Grade1h, pm25Grade1h, so2Flag, coFlag, o3Flag, no2Flag, pm10Flag, pm25Flag, collected_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sidoName, stationName
    ORDER BY collected_at DESC, mangName DESC NULLS LAST, dataTime DESC NULLS LAST, so2Value DESC NULLS LAST, coValue DESC NULLS LAST, o3Value DESC NULLS LAST, no2Value DESC NULLS LAST, pm10Value DESC NULLS LAST, pm10Value24 DESC NULLS LAST, pm25Value DESC NULLS LAST, pm25Value24 DESC NULLS LAST, khaiValue DESC NULLS LAST, khaiGrade DESC NULLS LAST, so2Grade DESC NULLS LAST, coGrade DESC NULLS LAST, o3Grade DESC NULLS LAST, no2Grade DESC NULLS LAST, pm10Grade DESC NULLS LAST, pm25Grade DESC NULLS LAST, pm10Grade1h DESC NULLS LAST, pm25Grade1h DESC NULLS LAST, so2Flag DESC NULLS LAST, coFlag DESC NULLS LAST, o3Flag DESC NULLS LAST, no2Flag DESC NULLS LAST, pm10Flag DESC NULLS LAST, pm25Flag DESC NULLS LAST
  ) AS rn
  FROM readings
  WHERE collected_at IS NOT NULL
)
WHERE rn = 1
