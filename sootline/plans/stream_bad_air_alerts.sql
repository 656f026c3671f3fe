-- One alert per distinct row graded bad or very bad.
SELECT sidoName AS region, stationName AS station, collected_at, khaiGrade AS khai_grade,
  CASE WHEN regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(khaiValue AS DOUBLE) END AS khai_value,
  CASE khaiGrade WHEN '3' THEN '나쁨' ELSE '매우나쁨' END AS grade_label
FROM (SELECT DISTINCT * FROM readings WHERE khaiGrade IN ('3', '4'))
