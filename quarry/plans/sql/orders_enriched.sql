-- Wide order rows: session, primary product, item and refund totals, tier and channel group.
WITH i AS (
  SELECT order_id, count(*) AS item_count,
         count(*) FILTER (WHERE is_primary_item IS NULL OR is_primary_item <> 'MQ==') AS cross_sell_count
  FROM order_items GROUP BY order_id),
r AS (
  SELECT order_id, count(*) AS refund_count, sum(refund_amount_usd) AS refund_amount
  FROM order_item_refunds GROUP BY order_id),
s AS (
  SELECT website_session_id, coalesce(utm_source, 'direct') AS utm_source,
         coalesce(utm_campaign, 'none') AS utm_campaign, utm_content, device_type, http_referer,
         is_repeat_session = 'MQ==' AS is_repeat_session
  FROM website_sessions)
SELECT o.order_id, o.created_at,
       CAST(o.created_at AS DATE) AS order_date,
       CAST(date_trunc('week', CAST(o.created_at AS DATE)) AS DATE) AS order_week,
       CAST(date_trunc('month', CAST(o.created_at AS DATE)) AS DATE) AS order_month,
       CAST(year(o.created_at) AS INTEGER) AS order_year,
       o.user_id, o.items_purchased, o.price_usd, o.cogs_usd,
       CAST(o.price_usd - o.cogs_usd AS DECIMAL(7,2)) AS margin_usd,
       s.website_session_id, s.utm_source, s.utm_campaign, s.utm_content, s.device_type,
       s.http_referer, s.is_repeat_session,
       o.primary_product_id, p.product_name AS primary_product_name,
       CAST(coalesce(i.item_count, 0) AS BIGINT) AS item_count,
       CAST(coalesce(i.cross_sell_count, 0) AS BIGINT) AS cross_sell_count,
       i.cross_sell_count > 0 AS has_cross_sell,
       CAST(coalesce(r.refund_count, 0) AS BIGINT) AS refund_count,
       CAST(coalesce(r.refund_amount, 0) AS DECIMAL(16,2)) AS refund_amount,
       CASE WHEN r.refund_count > 0 THEN TRUE END AS has_refund,
       CAST(o.price_usd - coalesce(r.refund_amount, 0) AS DECIMAL(17,2)) AS net_revenue,
       CASE WHEN o.price_usd >= 100 THEN 'High Value' WHEN o.price_usd >= 50 THEN 'Medium Value'
            ELSE 'Low Value' END AS order_tier,
       CASE s.utm_source WHEN 'direct' THEN 'Direct' WHEN 'gsearch' THEN 'Google Search'
            WHEN 'bsearch' THEN 'Bing Search' WHEN 'socialbook' THEN 'Social Media'
            ELSE 'Other' END AS channel_group
FROM shop_orders o
LEFT JOIN s ON o.website_session_id = s.website_session_id
LEFT JOIN products p ON o.primary_product_id = p.product_id
LEFT JOIN i ON o.order_id = i.order_id
LEFT JOIN r ON o.order_id = r.order_id
