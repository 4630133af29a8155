-- Forecast slot times held by more than one forecast row.
SELECT dt AS dt_unix, count(*) AS n_records FROM forecasts WHERE dt IS NOT NULL GROUP BY dt HAVING count(*) > 1
