-- Distinct stargazers per repository and month, with the running total to date.
WITH m AS (
  SELECT repository, CAST(date_trunc('month', CAST(starred_at AS DATE)) AS DATE) AS star_month,
         count(DISTINCT user_id) AS new_stars
  FROM stargazers GROUP BY ALL)
SELECT repository, star_month, CAST(new_stars AS BIGINT) AS new_stars,
       CAST(sum(new_stars) OVER (PARTITION BY repository ORDER BY star_month) AS BIGINT) AS total_stars
FROM m
