-- Rows per whole-hour lag with their share of checked rows.
WITH h AS (
  SELECT CAST(floor(lag_minutes / 60) AS BIGINT) AS lag_hours, count(*) AS n
  FROM (SELECT CASE WHEN (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND (regexp_full_match(dataTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}') AND try_strptime(dataTime, '%Y-%m-%d %H:%M') IS NOT NULL)
    THEN CAST(floor((epoch(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) - epoch(strptime(dataTime, '%Y-%m-%d %H:%M'))) / 60) AS BIGINT) END AS lag_minutes FROM readings)
  GROUP BY 1
)
SELECT lag_hours, n, CASE WHEN lag_hours IS NOT NULL THEN n / sum(n) FILTER (WHERE lag_hours IS NOT NULL) OVER () END AS share
FROM h
