-- Orders, revenue, margin and average order value per order month and session repeat flag.
WITH o AS (
  SELECT CAST(date_trunc('month', CAST(o.created_at AS DATE)) AS DATE) AS order_month,
         s.is_repeat_session = 'MQ==' AS is_repeat_session, o.price_usd, o.cogs_usd
  FROM shop_orders o LEFT JOIN website_sessions s ON o.website_session_id = s.website_session_id),
g AS (
  SELECT order_month, is_repeat_session, count(*) AS orders, sum(price_usd) AS revenue,
         sum(price_usd - cogs_usd) AS margin, CAST(sum(price_usd) * 100 AS HUGEINT) AS cents
  FROM o GROUP BY ALL)
SELECT order_month, is_repeat_session, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(16,2)) AS revenue, CAST(margin AS DECIMAL(17,2)) AS margin,
       sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100.0 AS avg_order_value
FROM g
