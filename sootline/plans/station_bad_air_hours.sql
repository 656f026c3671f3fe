-- Per station: graded rows and bad or very bad rows.
SELECT region, station, n_rows, n_graded, n_bad, n_very_bad,
  CASE WHEN n_graded > 0 THEN (n_bad + n_very_bad) / n_graded END AS bad_share
FROM (
  SELECT sidoName AS region, stationName AS station, count(*) AS n_rows,
    count(*) FILTER (WHERE khaiGrade IN ('1', '2', '3', '4')) AS n_graded,
    count(*) FILTER (WHERE khaiGrade = '3') AS n_bad,
    count(*) FILTER (WHERE khaiGrade = '4') AS n_very_bad
  FROM readings
  GROUP BY 1, 2
)
