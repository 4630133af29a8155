-- What each mart counts for an order, where they disagree.
WITH i AS (SELECT order_id, sum(price_usd) AS sold FROM order_items GROUP BY 1),
r AS (
  SELECT coalesce(o.order_id, i.order_id) AS order_id, coalesce(price_usd, 0) AS orders_revenue,
         CASE WHEN CAST(o.created_at AS DATE) IN (SELECT CAST(created_at AS DATE) FROM website_sessions)
              THEN price_usd ELSE 0 END AS daily_revenue,
         CASE WHEN o.website_session_id IN (SELECT website_session_id FROM website_sessions)
              THEN price_usd ELSE 0 END AS channel_revenue,
         coalesce(sold, 0) AS product_revenue
  FROM shop_orders o FULL JOIN i ON i.order_id = o.order_id)
SELECT * FROM r WHERE NOT (orders_revenue = daily_revenue AND orders_revenue = channel_revenue AND orders_revenue = product_revenue)
