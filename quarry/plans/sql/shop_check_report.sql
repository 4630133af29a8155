-- The twenty shop checks over the staged models and marts, with their failure counts.
WITH daily AS (SELECT CAST(created_at AS DATE) AS date FROM website_sessions GROUP BY 1),
channel AS (
  SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS session_month,
         coalesce(utm_source, 'direct'), coalesce(utm_campaign, 'none'), device_type
  FROM website_sessions GROUP BY ALL),
product AS (SELECT product_id FROM order_items GROUP BY 1),
enriched AS (
  SELECT o.order_id FROM shop_orders o
  LEFT JOIN website_sessions s ON o.website_session_id = s.website_session_id
  LEFT JOIN products p ON o.primary_product_id = p.product_id),
c AS (
  SELECT 'clean_sessions' AS model, 'unique' AS check_name, 'website_session_id' AS column_name,
         (SELECT count(*) FROM (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'clean_sessions', 'not_null', 'website_session_id',
         (SELECT count(*) FROM website_sessions WHERE website_session_id IS NULL)
  UNION ALL SELECT 'clean_sessions', 'not_null', 'utm_source',
         (SELECT count(*) FROM website_sessions WHERE coalesce(utm_source, 'direct') IS NULL)
  UNION ALL SELECT 'clean_sessions', 'accepted_values', 'device_type',
         (SELECT count(*) FROM website_sessions WHERE device_type IS NOT NULL AND device_type NOT IN ('mobile', 'desktop'))
  UNION ALL SELECT 'clean_orders', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'clean_orders', 'not_null', 'order_id', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'clean_orders', 'not_null', 'price_usd', (SELECT count(*) FROM shop_orders WHERE price_usd IS NULL)
  UNION ALL SELECT 'clean_orders', 'revenue_sign', 'price_usd', (SELECT count(*) FROM shop_orders WHERE price_usd < 0)
  UNION ALL SELECT 'clean_order_items', 'unique', 'order_item_id',
         (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'clean_order_items', 'not_null', 'order_item_id',
         (SELECT count(*) FROM order_items WHERE order_item_id IS NULL)
  UNION ALL SELECT 'clean_pageviews', 'unique', 'website_pageview_id',
         (SELECT count(*) FROM (SELECT website_pageview_id FROM website_pageviews WHERE website_pageview_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'clean_pageviews', 'not_null', 'website_pageview_id',
         (SELECT count(*) FROM website_pageviews WHERE website_pageview_id IS NULL)
  UNION ALL SELECT 'clean_refunds', 'unique', 'order_item_refund_id',
         (SELECT count(*) FROM (SELECT order_item_refund_id FROM order_item_refunds
                                WHERE order_item_refund_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'clean_refunds', 'not_null', 'order_item_refund_id',
         (SELECT count(*) FROM order_item_refunds WHERE order_item_refund_id IS NULL)
  UNION ALL SELECT 'daily_sales', 'unique', 'date',
         (SELECT count(*) FROM (SELECT date FROM daily WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'daily_sales', 'not_null', 'date', (SELECT count(*) FROM daily WHERE date IS NULL)
  UNION ALL SELECT 'channel_performance', 'not_null', 'session_month',
         (SELECT count(*) FROM channel WHERE session_month IS NULL)
  UNION ALL SELECT 'product_performance', 'not_null', 'product_id', (SELECT count(*) FROM product WHERE product_id IS NULL)
  UNION ALL SELECT 'orders_enriched', 'unique', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM enriched WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'orders_enriched', 'not_null', 'order_id', (SELECT count(*) FROM enriched WHERE order_id IS NULL))
SELECT model, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
