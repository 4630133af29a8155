-- Every order paired with its buyer's visits up to it, credited by first, last and equal shares.
WITH t AS (
  SELECT o.order_id, o.price_usd, s.website_session_id, coalesce(s.utm_source, 'direct') AS source,
         count(*) OVER o AS n,
         row_number() OVER (o ORDER BY s.created_at, s.website_session_id) AS nth
  FROM shop_orders o JOIN website_sessions s ON s.user_id = o.user_id AND s.created_at <= o.created_at
  WINDOW o AS (PARTITION BY o.order_id)),
r AS (
  SELECT source AS utm_source, order_id, CASE WHEN nth = 1 THEN price_usd ELSE 0 END AS first,
         CASE WHEN nth = n THEN price_usd ELSE 0 END AS last, CAST(CAST(price_usd AS DOUBLE) / n AS DECIMAL(38,17)) AS part FROM t
  UNION ALL
  SELECT NULL, order_id, price_usd, price_usd, price_usd FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM t))
SELECT utm_source, count(DISTINCT order_id) AS touched_orders, CAST(sum(first) AS DECIMAL(16,2)) AS first_touch_revenue,
       CAST(sum(last) AS DECIMAL(16,2)) AS last_touch_revenue, CAST(sum(part) AS DOUBLE) AS shared_revenue
FROM r GROUP BY 1
