-- Per region and pollutant pair, Pearson r over rows where both are present.
WITH v AS (
  SELECT sidoName AS region,
    CASE WHEN regexp_full_match(so2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(so2Value AS DOUBLE) END AS so2,
    CASE WHEN regexp_full_match(coValue, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(coValue AS DOUBLE) END AS co,
    CASE WHEN regexp_full_match(o3Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(o3Value AS DOUBLE) END AS o3,
    CASE WHEN regexp_full_match(no2Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(no2Value AS DOUBLE) END AS no2,
    CASE WHEN regexp_full_match(pm10Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm10Value AS DOUBLE) END AS pm10,
    CASE WHEN regexp_full_match(pm25Value, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pm25Value AS DOUBLE) END AS pm25
  FROM readings
)
SELECT region, 'so2' AS x, 'co' AS y, CASE WHEN regr_count(co, so2) >= 2 AND regr_sxx(co, so2) > 0 AND regr_syy(co, so2) > 0 THEN regr_sxy(co, so2) / sqrt(regr_sxx(co, so2) * regr_syy(co, so2)) END AS r, regr_count(co, so2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'so2' AS x, 'o3' AS y, CASE WHEN regr_count(o3, so2) >= 2 AND regr_sxx(o3, so2) > 0 AND regr_syy(o3, so2) > 0 THEN regr_sxy(o3, so2) / sqrt(regr_sxx(o3, so2) * regr_syy(o3, so2)) END AS r, regr_count(o3, so2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'so2' AS x, 'no2' AS y, CASE WHEN regr_count(no2, so2) >= 2 AND regr_sxx(no2, so2) > 0 AND regr_syy(no2, so2) > 0 THEN regr_sxy(no2, so2) / sqrt(regr_sxx(no2, so2) * regr_syy(no2, so2)) END AS r, regr_count(no2, so2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'so2' AS x, 'pm10' AS y, CASE WHEN regr_count(pm10, so2) >= 2 AND regr_sxx(pm10, so2) > 0 AND regr_syy(pm10, so2) > 0 THEN regr_sxy(pm10, so2) / sqrt(regr_sxx(pm10, so2) * regr_syy(pm10, so2)) END AS r, regr_count(pm10, so2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'so2' AS x, 'pm25' AS y, CASE WHEN regr_count(pm25, so2) >= 2 AND regr_sxx(pm25, so2) > 0 AND regr_syy(pm25, so2) > 0 THEN regr_sxy(pm25, so2) / sqrt(regr_sxx(pm25, so2) * regr_syy(pm25, so2)) END AS r, regr_count(pm25, so2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'co' AS x, 'o3' AS y, CASE WHEN regr_count(o3, co) >= 2 AND regr_sxx(o3, co) > 0 AND regr_syy(o3, co) > 0 THEN regr_sxy(o3, co) / sqrt(regr_sxx(o3, co) * regr_syy(o3, co)) END AS r, regr_count(o3, co) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'co' AS x, 'no2' AS y, CASE WHEN regr_count(no2, co) >= 2 AND regr_sxx(no2, co) > 0 AND regr_syy(no2, co) > 0 THEN regr_sxy(no2, co) / sqrt(regr_sxx(no2, co) * regr_syy(no2, co)) END AS r, regr_count(no2, co) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'co' AS x, 'pm10' AS y, CASE WHEN regr_count(pm10, co) >= 2 AND regr_sxx(pm10, co) > 0 AND regr_syy(pm10, co) > 0 THEN regr_sxy(pm10, co) / sqrt(regr_sxx(pm10, co) * regr_syy(pm10, co)) END AS r, regr_count(pm10, co) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'co' AS x, 'pm25' AS y, CASE WHEN regr_count(pm25, co) >= 2 AND regr_sxx(pm25, co) > 0 AND regr_syy(pm25, co) > 0 THEN regr_sxy(pm25, co) / sqrt(regr_sxx(pm25, co) * regr_syy(pm25, co)) END AS r, regr_count(pm25, co) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'o3' AS x, 'no2' AS y, CASE WHEN regr_count(no2, o3) >= 2 AND regr_sxx(no2, o3) > 0 AND regr_syy(no2, o3) > 0 THEN regr_sxy(no2, o3) / sqrt(regr_sxx(no2, o3) * regr_syy(no2, o3)) END AS r, regr_count(no2, o3) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'o3' AS x, 'pm10' AS y, CASE WHEN regr_count(pm10, o3) >= 2 AND regr_sxx(pm10, o3) > 0 AND regr_syy(pm10, o3) > 0 THEN regr_sxy(pm10, o3) / sqrt(regr_sxx(pm10, o3) * regr_syy(pm10, o3)) END AS r, regr_count(pm10, o3) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'o3' AS x, 'pm25' AS y, CASE WHEN regr_count(pm25, o3) >= 2 AND regr_sxx(pm25, o3) > 0 AND regr_syy(pm25, o3) > 0 THEN regr_sxy(pm25, o3) / sqrt(regr_sxx(pm25, o3) * regr_syy(pm25, o3)) END AS r, regr_count(pm25, o3) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'no2' AS x, 'pm10' AS y, CASE WHEN regr_count(pm10, no2) >= 2 AND regr_sxx(pm10, no2) > 0 AND regr_syy(pm10, no2) > 0 THEN regr_sxy(pm10, no2) / sqrt(regr_sxx(pm10, no2) * regr_syy(pm10, no2)) END AS r, regr_count(pm10, no2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'no2' AS x, 'pm25' AS y, CASE WHEN regr_count(pm25, no2) >= 2 AND regr_sxx(pm25, no2) > 0 AND regr_syy(pm25, no2) > 0 THEN regr_sxy(pm25, no2) / sqrt(regr_sxx(pm25, no2) * regr_syy(pm25, no2)) END AS r, regr_count(pm25, no2) AS n_pairs FROM v GROUP BY region
UNION ALL
SELECT region, 'pm10' AS x, 'pm25' AS y, CASE WHEN regr_count(pm25, pm10) >= 2 AND regr_sxx(pm25, pm10) > 0 AND regr_syy(pm25, pm10) > 0 THEN regr_sxy(pm25, pm10) / sqrt(regr_sxx(pm25, pm10) * regr_syy(pm25, pm10)) END AS r, regr_count(pm25, pm10) AS n_pairs FROM v GROUP BY region
