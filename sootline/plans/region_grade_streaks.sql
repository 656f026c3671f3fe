-- Per region, the longest run of consecutive graded polls whose median index grade is 3 or worse.
WITH p AS (
  SELECT sidoName AS region, collected_at, median(CAST(khaiGrade AS INTEGER)) AS median_grade
  FROM readings
  WHERE collected_at IS NOT NULL AND khaiGrade IN ('1', '2', '3', '4')
  GROUP BY 1, 2
), g AS (
  SELECT *, median_grade >= 3 AS bad,
    row_number() OVER (PARTITION BY region ORDER BY collected_at)
      - row_number() OVER (PARTITION BY region, median_grade >= 3 ORDER BY collected_at) AS grp
  FROM p
), runs AS (
  SELECT region, count(*) AS n_polls, min(collected_at) AS first_at, max(collected_at) AS last_at
  FROM g WHERE bad GROUP BY region, grp
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY n_polls DESC, first_at) AS rk FROM runs
  ) WHERE rk = 1
)
SELECT r.region, CAST(coalesce(b.n_polls, 0) AS BIGINT) AS longest_run, b.first_at, b.last_at
FROM (SELECT DISTINCT region FROM p) r LEFT JOIN best b ON r.region = b.region
