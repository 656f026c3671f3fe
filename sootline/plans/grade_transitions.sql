-- Changes of a station's index grade between consecutive polls.
WITH p AS (
  SELECT sidoName AS region, stationName AS station, collected_at, max(khaiGrade) AS grade
  FROM readings
  WHERE collected_at IS NOT NULL
  GROUP BY 1, 2, 3
), q AS (
  SELECT region, station,
    lag(collected_at) OVER w AS from_at, collected_at AS to_at,
    lag(grade) OVER w AS from_grade, grade AS to_grade
  FROM p
  WINDOW w AS (PARTITION BY region, station ORDER BY collected_at)
)
SELECT * FROM q
WHERE from_at IS NOT NULL AND from_grade IS DISTINCT FROM to_grade
