-- Star rows whose user login is NULL.
SELECT user_id AS usuario_github_id, repository AS repositorio_nombre_completo, starred_at
FROM stargazers WHERE "user".login IS NULL
