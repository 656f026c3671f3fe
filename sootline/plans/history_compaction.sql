-- Rows per local collection day partition (NULL stamps in one unknown-day partition).
SELECT substr(collected_at, 1, 10) AS day, count(*) AS n_rows
FROM readings
GROUP BY 1
