-- Forecast rows whose rain probability lies outside 0..1.
SELECT dt AS dt_unix, city.id AS ciudad_id, pop AS prob_precipitacion
FROM forecasts WHERE pop IS NOT NULL AND (pop < 0 OR pop > 1)
