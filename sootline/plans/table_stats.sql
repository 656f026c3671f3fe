-- Row and column counts of the three input tables.
SELECT 'readings' AS table_name, (SELECT count(*) FROM readings) AS n_rows, (SELECT count(*) FROM (DESCRIBE readings)) :: INTEGER AS n_columns
UNION ALL
SELECT 'landing_files', (SELECT count(*) FROM landing_files), (SELECT count(*) FROM (DESCRIBE landing_files)) :: INTEGER
UNION ALL
SELECT 'feed_pages', (SELECT count(*) FROM feed_pages), (SELECT count(*) FROM (DESCRIBE feed_pages)) :: INTEGER
