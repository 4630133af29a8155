-- Different visitors on each date, in the last 7 and 30 dates up to it, and visitors seen for the first time.
WITH v AS (SELECT DISTINCT CAST(created_at AS DATE) AS d, user_id FROM website_sessions),
days AS (SELECT DISTINCT d FROM v),
firsts AS (SELECT user_id, min(d) AS d FROM v GROUP BY 1)
SELECT days.d AS date,
       CAST(count(DISTINCT v.user_id) FILTER (v.d = days.d) AS BIGINT) AS visitors_1d,
       CAST(count(DISTINCT v.user_id) FILTER (v.d > days.d - 7) AS BIGINT) AS visitors_7d,
       CAST(count(DISTINCT v.user_id) AS BIGINT) AS visitors_30d,
       CAST((SELECT count(*) FROM firsts WHERE firsts.d = days.d) AS BIGINT) AS new_visitors
FROM days JOIN v ON v.d BETWEEN days.d - 29 AND days.d
GROUP BY 1
