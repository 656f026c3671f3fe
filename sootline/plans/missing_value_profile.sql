-- Per region and value column: numeric, dash, empty and other counts.
SELECT sidoName AS region, 'so2Value' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE so2Value = '-') AS n_dash,
  count(*) FILTER (WHERE so2Value IS NULL OR so2Value = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR so2Value = '-' OR so2Value IS NULL OR so2Value = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'coValue' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE coValue = '-') AS n_dash,
  count(*) FILTER (WHERE coValue IS NULL OR coValue = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR coValue = '-' OR coValue IS NULL OR coValue = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'o3Value' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE o3Value = '-') AS n_dash,
  count(*) FILTER (WHERE o3Value IS NULL OR o3Value = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR o3Value = '-' OR o3Value IS NULL OR o3Value = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'no2Value' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE no2Value = '-') AS n_dash,
  count(*) FILTER (WHERE no2Value IS NULL OR no2Value = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR no2Value = '-' OR no2Value IS NULL OR no2Value = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'pm10Value' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE pm10Value = '-') AS n_dash,
  count(*) FILTER (WHERE pm10Value IS NULL OR pm10Value = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR pm10Value = '-' OR pm10Value IS NULL OR pm10Value = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'pm10Value24' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(pm10Value24, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE pm10Value24 = '-') AS n_dash,
  count(*) FILTER (WHERE pm10Value24 IS NULL OR pm10Value24 = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(pm10Value24, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR pm10Value24 = '-' OR pm10Value24 IS NULL OR pm10Value24 = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'pm25Value' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE pm25Value = '-') AS n_dash,
  count(*) FILTER (WHERE pm25Value IS NULL OR pm25Value = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR pm25Value = '-' OR pm25Value IS NULL OR pm25Value = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'pm25Value24' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(pm25Value24, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE pm25Value24 = '-') AS n_dash,
  count(*) FILTER (WHERE pm25Value24 IS NULL OR pm25Value24 = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(pm25Value24, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR pm25Value24 = '-' OR pm25Value24 IS NULL OR pm25Value24 = '')) AS n_other
FROM readings GROUP BY sidoName
UNION ALL
SELECT sidoName AS region, 'khaiValue' AS measure, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE khaiValue = '-') AS n_dash,
  count(*) FILTER (WHERE khaiValue IS NULL OR khaiValue = '') AS n_null,
  count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(khaiValue, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR khaiValue = '-' OR khaiValue IS NULL OR khaiValue = '')) AS n_other
FROM readings GROUP BY sidoName
