-- Rows whose measurement time lags the collection time by more than two hours.
SELECT stationName, sidoName, dataTime, collected_at, lag_minutes
FROM (SELECT *, CASE WHEN (regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND (regexp_full_match(dataTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}') AND try_strptime(dataTime, '%Y-%m-%d %H:%M') IS NOT NULL)
    THEN CAST(floor((epoch(strptime(collected_at, '%Y-%m-%d %H:%M:%S')) - epoch(strptime(dataTime, '%Y-%m-%d %H:%M'))) / 60) AS BIGINT) END AS lag_minutes FROM readings)
WHERE lag_minutes > 120
