-- The first five rows by region, station, stamp and every other column.
SELECT *
FROM readings
ORDER BY sidoName ASC NULLS FIRST, stationName ASC NULLS FIRST, collected_at ASC NULLS FIRST, mangName ASC NULLS FIRST, dataTime ASC NULLS FIRST, so2Value ASC NULLS FIRST, coValue ASC NULLS FIRST, o3Value ASC NULLS FIRST, no2Value ASC NULLS FIRST, pm10Value ASC NULLS FIRST, pm10Value24 ASC NULLS FIRST, pm25Value ASC NULLS FIRST, pm25Value24 ASC NULLS FIRST, khaiValue ASC NULLS FIRST, khaiGrade ASC NULLS FIRST, so2Grade ASC NULLS FIRST, coGrade ASC NULLS FIRST, o3Grade ASC NULLS FIRST, no2Grade ASC NULLS FIRST, pm10Grade ASC NULLS FIRST, pm25Grade ASC NULLS FIRST, pm10Grade1h ASC NULLS FIRST, pm25Grade1h ASC NULLS FIRST, so2Flag ASC NULLS FIRST, coFlag ASC NULLS FIRST, o3Flag ASC NULLS FIRST, no2Flag ASC NULLS FIRST, pm10Flag ASC NULLS FIRST, pm25Flag ASC NULLS FIRST
LIMIT 5
