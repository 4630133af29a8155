-- The forecast row count when it lies outside 1..40.
SELECT * FROM (SELECT count(*) AS row_count FROM forecasts) WHERE row_count < 1 OR row_count > 40
