-- Rows per non-NULL region, largest first.
SELECT sidoName AS region, count(*) AS n
FROM readings
WHERE sidoName IS NOT NULL
GROUP BY sidoName
ORDER BY n DESC, region
