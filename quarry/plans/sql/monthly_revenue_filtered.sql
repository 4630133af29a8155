-- Orders, revenue and margin per order month, first half of 2025, search-engine sessions.
SELECT CAST(date_trunc('month', CAST(o.created_at AS DATE)) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.price_usd) AS DECIMAL(16,2)) AS revenue,
       CAST(sum(o.price_usd - o.cogs_usd) AS DECIMAL(17,2)) AS margin
FROM shop_orders o JOIN website_sessions s ON o.website_session_id = s.website_session_id
WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND coalesce(s.utm_source, 'direct') IN ('gsearch', 'bsearch')
GROUP BY 1
