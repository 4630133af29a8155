-- Conversion per source and device from the channel table's summed counts.
WITH s AS (
  SELECT website_session_id, coalesce(utm_source, 'direct') AS utm_source,
         coalesce(utm_campaign, 'none') AS utm_campaign, device_type,
         CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS session_month
  FROM website_sessions),
g AS (
  SELECT s.session_month, s.utm_source, s.utm_campaign, s.device_type,
         count(DISTINCT s.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
  FROM s LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id GROUP BY ALL),
t AS (SELECT utm_source, device_type, sum(sessions) AS sessions, sum(orders) AS orders FROM g GROUP BY ALL)
SELECT utm_source, device_type, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       ((20000 * CAST(orders AS HUGEINT) + sessions) // (2 * sessions)) / 100.0 AS conversion_rate
FROM t
