-- Daily orders, revenue and conversion on session days of the first half of 2025.
WITH s AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n FROM website_sessions GROUP BY 1),
o AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1)
SELECT s.d AS date, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(16,2)) AS revenue,
       ((20000 * CAST(coalesce(o.n, 0) AS HUGEINT) + s.n) // (2 * s.n)) / 100.0 AS conversion_rate
FROM s LEFT JOIN o ON s.d = o.d
WHERE s.d BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
