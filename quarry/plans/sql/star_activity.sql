-- Star activity: every star joined to every branch of its repository by exact text.
SELECT s.starred_at, CAST(s.starred_at AS DATE) AS fecha,
       CAST(year(s.starred_at) AS INTEGER) AS anio, CAST(month(s.starred_at) AS INTEGER) AS mes,
       CAST(day(s.starred_at) AS INTEGER) AS dia,
       s.user_id AS usuario_github_id, s."user".login AS usuario_login, s."user".type AS usuario_tipo,
       s."user".site_admin AS usuario_es_admin, s."user".html_url AS usuario_perfil_url,
       s."user".avatar_url AS usuario_avatar_url, s.repository AS repositorio_nombre_completo,
       split_part(s.repository, '/', 1) AS repositorio_propietario,
       split_part(s.repository, '/', 2) AS repositorio_nombre,
       b.name AS rama_principal_nombre, b."commit".sha AS rama_principal_sha,
       b.protected AS rama_principal_protegida
FROM stargazers s LEFT JOIN branches b ON s.repository = b.repository
