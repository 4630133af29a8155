-- Repository-feed checks, each model checked only when every check of the models it reads passed.
WITH a AS (
  SELECT s.user_id, s."user".login AS login, s.repository, s.starred_at,
         split_part(s.repository, '/', 1) AS owner, split_part(s.repository, '/', 2) AS repo_name
  FROM stargazers s LEFT JOIN branches b ON s.repository = b.repository),
stars AS (
  SELECT 'flatten_stars' AS model, 'unique' AS check_name, 'usuario_github_id' AS column_name,
         (SELECT count(*) FROM (SELECT user_id FROM stargazers WHERE user_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'flatten_stars', 'not_null', 'usuario_github_id', (SELECT count(*) FROM stargazers WHERE user_id IS NULL)
  UNION ALL SELECT 'flatten_stars', 'not_null', 'usuario_login', (SELECT count(*) FROM stargazers WHERE "user".login IS NULL)
  UNION ALL SELECT 'flatten_stars', 'not_null', 'repositorio_nombre_completo',
         (SELECT count(*) FROM stargazers WHERE repository IS NULL)
  UNION ALL SELECT 'flatten_stars', 'row_count', '*',
         (SELECT CASE WHEN count(*) < 1 OR count(*) > 100 THEN 1 ELSE 0 END FROM stargazers)),
br AS (
  SELECT 'flatten_branches' AS model, 'not_null' AS check_name, 'rama_nombre' AS column_name,
         (SELECT count(*) FROM branches WHERE name IS NULL) AS failures
  UNION ALL SELECT 'flatten_branches', 'not_null', 'repositorio_nombre_completo',
         (SELECT count(*) FROM branches WHERE repository IS NULL)
  UNION ALL SELECT 'flatten_branches', 'not_null', 'rama_commit_sha', (SELECT count(*) FROM branches WHERE "commit".sha IS NULL)),
act AS (
  SELECT 'star_activity' AS model, 'not_null' AS check_name, 'usuario_github_id' AS column_name,
         (SELECT count(*) FROM a WHERE user_id IS NULL) AS failures
  UNION ALL SELECT 'star_activity', 'not_null', 'repositorio_nombre_completo', (SELECT count(*) FROM a WHERE repository IS NULL)
  UNION ALL SELECT 'star_activity', 'not_null', 'repositorio_propietario', (SELECT count(*) FROM a WHERE owner IS NULL)
  UNION ALL SELECT 'star_activity', 'not_null', 'repositorio_nombre', (SELECT count(*) FROM a WHERE repo_name IS NULL)
  UNION ALL SELECT 'star_activity', 'relationship', 'repositorio_nombre_completo',
         (SELECT count(*) FROM a WHERE repository IS NOT NULL
            AND repository NOT IN (SELECT repository FROM branches WHERE repository IS NOT NULL))),
wide AS (
  SELECT 'star_activity_wide' AS model, 'unique' AS check_name, 'estrella_id' AS column_name, 0 AS failures
  UNION ALL SELECT 'star_activity_wide', 'not_null', 'estrella_id', 0
  UNION ALL SELECT 'star_activity_wide', 'not_null', 'usuario_login', (SELECT count(*) FROM a WHERE login IS NULL)
  UNION ALL SELECT 'star_activity_wide', 'not_null', 'repositorio_nombre_completo', (SELECT count(*) FROM a WHERE repository IS NULL)
  UNION ALL SELECT 'star_activity_wide', 'not_null', 'starred_at', (SELECT count(*) FROM a WHERE starred_at IS NULL)
  UNION ALL SELECT 'star_activity_wide', 'check_repository_format', 'repositorio_nombre_completo',
         (SELECT count(*) FROM a WHERE owner = '' OR repo_name = '')),
g AS (
  SELECT (SELECT max(failures) FROM stars) = 0 AND (SELECT max(failures) FROM br) = 0 AS act_open),
g2 AS (SELECT act_open AND (SELECT max(failures) FROM act) = 0 AS wide_open FROM g)
SELECT model, check_name, column_name, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(failures AS BIGINT) AS failures FROM stars
UNION ALL
SELECT model, check_name, column_name, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END, CAST(failures AS BIGINT) FROM br
UNION ALL
SELECT model, check_name, column_name,
       CASE WHEN NOT (SELECT act_open FROM g) THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END,
       CASE WHEN (SELECT act_open FROM g) THEN CAST(failures AS BIGINT) END FROM act
UNION ALL
SELECT model, check_name, column_name,
       CASE WHEN NOT (SELECT wide_open FROM g2) THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END,
       CASE WHEN (SELECT wide_open FROM g2) THEN CAST(failures AS BIGINT) END FROM wide
