-- Users by month of first visit: who is active, and what the cohort orders, in each later month.
WITH c AS (SELECT user_id, date_trunc('month', min(created_at)) AS cohort_month FROM website_sessions GROUP BY 1),
e AS (
  SELECT user_id, created_at, NULL AS price_usd, TRUE AS visit FROM website_sessions
  UNION ALL SELECT user_id, created_at, price_usd, FALSE FROM shop_orders)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, created_at) AS INT) AS months_later,
       any_value(size) AS cohort_users, count(DISTINCT user_id) FILTER (visit) AS active_users,
       count(*) FILTER (NOT visit) AS orders, CAST(coalesce(sum(price_usd), 0) AS DECIMAL(16,2)) AS revenue
FROM e JOIN c USING (user_id) JOIN (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2
