-- Sessions, orders and money per period, source and device, each level also over all.
WITH s AS (SELECT website_session_id, CAST(created_at AS DATE) AS session_date, coalesce(utm_source, 'direct') AS utm_source, device_type FROM website_sessions),
o AS (SELECT CAST(created_at AS DATE) AS order_date, session_date, utm_source, device_type, price_usd, price_usd - cogs_usd AS margin
      FROM shop_orders LEFT JOIN s USING (website_session_id)),
f AS (
  SELECT session_date AS d, utm_source, device_type, 1 AS sessions, 0 AS orders, 0 AS session_orders, 0 AS revenue, 0 AS margin FROM s
  UNION ALL SELECT order_date, utm_source, device_type, 0, 1, 0, price_usd, margin FROM o
  UNION ALL SELECT session_date, utm_source, device_type, 0, 0, 1, 0, 0 FROM o WHERE session_date IS NOT NULL),
p AS (
  SELECT 'day' AS period, d AS period_start, * EXCLUDE d FROM f
  UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * EXCLUDE d FROM f
  UNION ALL SELECT 'all', NULL, * EXCLUDE d FROM f),
l AS (
  SELECT period, period_start, every_source, CASE WHEN NOT every_source THEN utm_source END AS utm_source,
         every_device, CASE WHEN NOT every_device THEN device_type END AS device_type, sessions, orders, session_orders, revenue, margin
  FROM p, (VALUES (TRUE), (FALSE)) a(every_source), (VALUES (TRUE), (FALSE)) b(every_device))
SELECT period, period_start, every_source, utm_source, every_device, device_type,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(session_orders) AS BIGINT) AS session_orders,
       CAST(sum(revenue) AS DECIMAL(16,2)) AS revenue, CAST(sum(margin) AS DECIMAL(17,2)) AS margin
FROM l GROUP BY ALL
