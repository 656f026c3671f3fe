-- The distinct rows of the measurement table.
SELECT DISTINCT * FROM readings
