-- Earlier forecasts of a slot against the last one made for it.
WITH f AS (
  SELECT city.id AS ciudad_id, dt, extracted_at, main.temp AS temp
  FROM (SELECT DISTINCT * FROM forecasts) WHERE main.temp IS NOT NULL),
m AS (SELECT *, max(extracted_at) OVER (PARTITION BY ciudad_id, dt) AS newest FROM f),
l AS (SELECT ciudad_id, dt, avg(temp) AS last FROM m WHERE extracted_at = newest GROUP BY 1, 2)
SELECT m.ciudad_id, CAST(floor((m.dt * 1000000 - epoch_us(m.extracted_at)) / 86400000000) AS INT) AS days_ahead,
       count(*) AS forecasts, avg(abs(temp - last)) AS mean_change_c
FROM m JOIN l ON m.dt = l.dt AND m.ciudad_id IS NOT DISTINCT FROM l.ciudad_id
WHERE extracted_at < newest GROUP BY 1, 2
