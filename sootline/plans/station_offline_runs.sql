-- Runs of consecutive polls where a station reported no measurement time.
WITH p AS (
  SELECT sidoName AS region, stationName AS station, collected_at, count(dataTime) = 0 AS offline
  FROM readings
  WHERE collected_at IS NOT NULL
  GROUP BY 1, 2, 3
), g AS (
  SELECT *,
    row_number() OVER (PARTITION BY region, station ORDER BY collected_at)
      - row_number() OVER (PARTITION BY region, station, offline ORDER BY collected_at) AS grp
  FROM p
)
SELECT region, station, min(collected_at) AS first_at, max(collected_at) AS last_at, count(*) AS n_polls
FROM g
WHERE offline
GROUP BY region, station, grp
