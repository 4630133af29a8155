-- Orders, revenue, refunded orders and net revenue per value tier and channel group.
WITH r AS (SELECT order_id, sum(refund_amount_usd) AS amount FROM order_item_refunds GROUP BY 1),
e AS (
  SELECT o.price_usd, r.order_id IS NOT NULL AS refunded,
         o.price_usd - coalesce(r.amount, 0) AS net_revenue,
         CASE WHEN o.price_usd >= 100 THEN 'High Value' WHEN o.price_usd >= 50 THEN 'Medium Value'
              ELSE 'Low Value' END AS order_tier,
         CASE coalesce(s.utm_source, CASE WHEN s.website_session_id IS NOT NULL THEN 'direct' END)
              WHEN 'direct' THEN 'Direct' WHEN 'gsearch' THEN 'Google Search'
              WHEN 'bsearch' THEN 'Bing Search' WHEN 'socialbook' THEN 'Social Media'
              ELSE 'Other' END AS channel_group
  FROM shop_orders o LEFT JOIN website_sessions s ON o.website_session_id = s.website_session_id
  LEFT JOIN r ON o.order_id = r.order_id)
SELECT order_tier, channel_group, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(price_usd) AS DECIMAL(16,2)) AS revenue,
       CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS refunded_orders,
       CAST(sum(net_revenue) AS DECIMAL(27,2)) AS net_revenue
FROM e GROUP BY ALL
