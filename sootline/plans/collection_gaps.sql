-- Local hours between the first and last poll with no poll or several polls.
WITH polls AS (
  SELECT strptime(substr(collected_at, 1, 13), '%Y-%m-%d %H') AS h, count(DISTINCT collected_at) AS n
  FROM readings
  WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM polls
)
SELECT strftime(hours.h, '%Y-%m-%d %H:00') AS hour, CAST(coalesce(polls.n, 0) AS BIGINT) AS n_polls
FROM hours LEFT JOIN polls ON hours.h = polls.h
WHERE coalesce(polls.n, 0) <> 1
