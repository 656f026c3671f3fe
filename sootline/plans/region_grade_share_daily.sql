-- Per region and local day, the share of graded rows in each grade.
WITH s AS (
  SELECT sidoName AS region, substr(collected_at, 1, 10) AS day, count(*) AS n_rows,
    count(*) FILTER (WHERE khaiGrade IN ('1', '2', '3', '4')) AS n_graded,
    count(*) FILTER (WHERE khaiGrade = '1') AS g1,
    count(*) FILTER (WHERE khaiGrade = '2') AS g2,
    count(*) FILTER (WHERE khaiGrade = '3') AS g3,
    count(*) FILTER (WHERE khaiGrade = '4') AS g4
  FROM readings
  WHERE collected_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT region, day, n_rows, n_graded,
  CASE WHEN n_graded > 0 THEN g1 / n_graded END AS share_1,
  CASE WHEN n_graded > 0 THEN g2 / n_graded END AS share_2,
  CASE WHEN n_graded > 0 THEN g3 / n_graded END AS share_3,
  CASE WHEN n_graded > 0 THEN g4 / n_graded END AS share_4
FROM s
