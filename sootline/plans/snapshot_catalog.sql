-- One row per valid poll stamp with its instant and counts.
SELECT collected_at,
  strptime(collected_at || ' +09:00', '%Y-%m-%d %H:%M:%S %z') AS collected_utc,
  substr(collected_at, 1, 10) AS local_day,
  CAST(substr(collected_at, 12, 2) AS INTEGER) AS local_hour,
  count(*) AS n_rows,
  count(DISTINCT stationName) AS n_stations,
  count(DISTINCT sidoName) AS n_regions,
  count(*) FILTER (WHERE dataTime IS NULL) AS n_offline
FROM readings
WHERE (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY collected_at
