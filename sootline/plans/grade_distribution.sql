-- Rows per region and raw index grade in the latest snapshot.
SELECT region, khai_grade, CASE khai_grade WHEN '1' THEN '좋음' WHEN '2' THEN '보통' WHEN '3' THEN '나쁨' WHEN '4' THEN '매우나쁨' ELSE '미측정' END AS grade_label, n_stations
FROM (
  SELECT sidoName AS region, khaiGrade AS khai_grade, count(*) AS n_stations
  FROM readings
  WHERE collected_at = (SELECT max(collected_at) FROM readings)
  GROUP BY sidoName, khaiGrade
)
ORDER BY region ASC NULLS FIRST, khai_grade ASC NULLS FIRST
