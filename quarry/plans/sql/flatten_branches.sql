-- Flat branches: repository, branch, commit hash and link, protection.
SELECT repository AS repositorio_nombre_completo, name AS rama_nombre,
       "commit".sha AS rama_commit_sha, "commit".url AS rama_commit_url, protected AS rama_protegida
FROM branches
