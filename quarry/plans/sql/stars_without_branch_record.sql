-- Star rows whose repository has no branch record.
SELECT repository AS repositorio_nombre_completo, user_id AS usuario_github_id, starred_at
FROM stargazers s
WHERE repository IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.repository = s.repository)
