-- Channel table: distinct sessions and orders per session month, source, campaign, device.
WITH s AS (
  SELECT website_session_id,
         CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS session_month,
         coalesce(utm_source, 'direct') AS utm_source,
         coalesce(utm_campaign, 'none') AS utm_campaign,
         device_type
  FROM website_sessions),
g AS (
  SELECT s.session_month, s.utm_source, s.utm_campaign, s.device_type,
         count(DISTINCT s.website_session_id) AS sessions,
         count(DISTINCT o.order_id) AS orders,
         coalesce(sum(o.price_usd), 0) AS revenue,
         coalesce(sum(o.price_usd - o.cogs_usd), 0) AS margin
  FROM s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
  GROUP BY ALL),
c AS (SELECT *, CAST(revenue * 100 AS HUGEINT) AS cents FROM g)
SELECT session_month, utm_source, utm_campaign, device_type,
       CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       ((20000 * CAST(orders AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 AS conversion_rate,
       CAST(revenue AS DECIMAL(16,2)) AS revenue,
       CAST(margin AS DECIMAL(17,2)) AS margin,
       sign(cents) * ((2 * abs(cents) + sessions) // (2 * sessions)) / 100.0 AS revenue_per_session,
       CASE WHEN orders = 0 THEN NULL
            ELSE sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100.0 END AS avg_order_value
FROM c
