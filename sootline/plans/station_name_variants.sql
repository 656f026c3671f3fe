-- Station names that differ only by surrounding white space.
WITH n AS (
  SELECT sidoName, stationName, count(*) AS k FROM readings GROUP BY 1, 2
)
SELECT sidoName AS region,
  regexp_replace(stationName, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clean_name,
  list_sort(list(stationName)) AS variants, sum(k) AS n_rows
FROM n
GROUP BY 1, 2
HAVING count(*) >= 2
