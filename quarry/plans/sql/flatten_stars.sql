-- Flat stars: user fields and the star's calendar parts.
SELECT user_id AS usuario_github_id, "user".login AS usuario_login, "user".type AS usuario_tipo,
       "user".site_admin AS usuario_es_admin, "user".html_url AS usuario_perfil_url,
       "user".avatar_url AS usuario_avatar_url, repository AS repositorio_nombre_completo,
       starred_at, CAST(starred_at AS DATE) AS fecha,
       CAST(year(starred_at) AS INTEGER) AS anio, CAST(month(starred_at) AS INTEGER) AS mes,
       CAST(day(starred_at) AS INTEGER) AS dia
FROM stargazers
