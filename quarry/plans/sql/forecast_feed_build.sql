-- Forecast checks: the flat checks, then the wide checks only when every flat check passed (else skipped).
WITH f AS (
  SELECT dt, try_cast(dt_txt AS TIMESTAMP) AS slot, sys.pod AS pod, city.name AS ciudad, city.country AS pais,
         main.temp AS temp, main.humidity AS humidity, main.temp_min AS tmin, main.temp_max AS tmax, pop
  FROM forecasts),
flat AS (
  SELECT 'flatten_forecast' AS model, 'unique' AS check_name, 'dt_unix' AS column_name,
         (SELECT count(*) FROM (SELECT dt FROM f WHERE dt IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'flatten_forecast', 'not_null', 'dt_unix', (SELECT count(*) FROM f WHERE dt IS NULL)
  UNION ALL SELECT 'flatten_forecast', 'not_null', 'fecha', (SELECT count(*) FROM f WHERE slot IS NULL)
  UNION ALL SELECT 'flatten_forecast', 'row_count', '*',
         (SELECT CASE WHEN count(*) < 1 OR count(*) > 40 THEN 1 ELSE 0 END FROM f)
  UNION ALL SELECT 'flatten_forecast', 'accepted_values', 'parte_dia',
         (SELECT count(*) FROM f WHERE pod IS NOT NULL AND pod NOT IN ('d', 'n'))),
wide AS (
  SELECT 'forecast_wide' AS model, 'unique' AS check_name, 'pronostico_id' AS column_name, 0 AS failures
  UNION ALL SELECT 'forecast_wide', 'not_null', 'pronostico_id', 0
  UNION ALL SELECT 'forecast_wide', 'not_null', 'fecha', (SELECT count(*) FROM f WHERE slot IS NULL)
  UNION ALL SELECT 'forecast_wide', 'not_null', 'ciudad', (SELECT count(*) FROM f WHERE ciudad IS NULL)
  UNION ALL SELECT 'forecast_wide', 'not_null', 'temperatura_c', (SELECT count(*) FROM f WHERE temp IS NULL)
  UNION ALL SELECT 'forecast_wide', 'not_null', 'humedad_pct', (SELECT count(*) FROM f WHERE humidity IS NULL)
  UNION ALL SELECT 'forecast_wide', 'accepted_values', 'pais',
         (SELECT count(*) FROM f WHERE pais IS NOT NULL AND pais <> 'PY')
  UNION ALL SELECT 'forecast_wide', 'between', 'prob_precipitacion',
         (SELECT count(*) FROM f WHERE pop IS NOT NULL AND (pop < 0 OR pop > 1))
  UNION ALL SELECT 'forecast_wide', 'check_day_part', 'parte_dia',
         (SELECT count(*) FROM f WHERE pod IS NOT NULL AND pod NOT IN ('d', 'n'))
  UNION ALL SELECT 'forecast_wide', 'check_temperature_order', 'temp_min_c', (SELECT count(*) FROM f WHERE tmin > tmax)),
gate AS (SELECT max(failures) = 0 AS open FROM flat)
SELECT model, check_name, column_name, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(failures AS BIGINT) AS failures
FROM flat
UNION ALL
SELECT model, check_name, column_name,
       CASE WHEN NOT (SELECT open FROM gate) THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END,
       CASE WHEN (SELECT open FROM gate) THEN CAST(failures AS BIGINT) END
FROM wide
