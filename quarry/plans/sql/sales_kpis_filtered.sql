-- Headline card over orders of the first half of 2025 from search-engine sessions.
WITH o AS (
  SELECT o.* FROM shop_orders o JOIN website_sessions s ON o.website_session_id = s.website_session_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    AND coalesce(s.utm_source, 'direct') IN ('gsearch', 'bsearch'))
SELECT CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(price_usd), 0) AS DECIMAL(16,2)) AS revenue,
       CAST(coalesce(sum(price_usd - cogs_usd), 0) AS DECIMAL(17,2)) AS margin,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         sign(CAST(sum(price_usd) * 100 AS HUGEINT))
         * ((2 * abs(CAST(sum(price_usd) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100.0 END AS avg_order_value
FROM o
