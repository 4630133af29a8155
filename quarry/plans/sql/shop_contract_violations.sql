-- Load-contract violations of the six shop tables: one row per violating row, rule and column.
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM products WHERE created_at IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'product_name' AS column_name, 'not_null' AS rule FROM products WHERE product_name IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'product_name', 'max_length' FROM products WHERE length(product_name) > 45
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'product_id', 'primary_key' FROM products WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'website_sessions' AS table_name, CAST(website_session_id AS BIGINT) AS row_key, 'website_session_id' AS column_name, 'not_null' AS rule FROM website_sessions WHERE website_session_id IS NULL
UNION ALL
SELECT 'website_sessions' AS table_name, CAST(website_session_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM website_sessions WHERE created_at IS NULL
UNION ALL
SELECT 'website_sessions' AS table_name, CAST(website_session_id AS BIGINT) AS row_key, 'user_id' AS column_name, 'not_null' AS rule FROM website_sessions WHERE user_id IS NULL
UNION ALL
SELECT 'website_sessions' AS table_name, CAST(website_session_id AS BIGINT) AS row_key, 'is_repeat_session' AS column_name, 'not_null' AS rule FROM website_sessions WHERE is_repeat_session IS NULL
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'is_repeat_session', 'max_length' FROM website_sessions WHERE length(is_repeat_session) > 45
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'utm_source', 'max_length' FROM website_sessions WHERE length(utm_source) > 45
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'utm_campaign', 'max_length' FROM website_sessions WHERE length(utm_campaign) > 45
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'utm_content', 'max_length' FROM website_sessions WHERE length(utm_content) > 45
UNION ALL
SELECT 'website_sessions' AS table_name, CAST(website_session_id AS BIGINT) AS row_key, 'device_type' AS column_name, 'not_null' AS rule FROM website_sessions WHERE device_type IS NULL
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'device_type', 'max_length' FROM website_sessions WHERE length(device_type) > 45
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'http_referer', 'max_length' FROM website_sessions WHERE length(http_referer) > 45
UNION ALL
SELECT 'website_sessions', CAST(website_session_id AS BIGINT), 'website_session_id', 'primary_key' FROM website_sessions WHERE website_session_id IN (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'website_pageviews' AS table_name, CAST(website_pageview_id AS BIGINT) AS row_key, 'website_pageview_id' AS column_name, 'not_null' AS rule FROM website_pageviews WHERE website_pageview_id IS NULL
UNION ALL
SELECT 'website_pageviews' AS table_name, CAST(website_pageview_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM website_pageviews WHERE created_at IS NULL
UNION ALL
SELECT 'website_pageviews' AS table_name, CAST(website_pageview_id AS BIGINT) AS row_key, 'website_session_id' AS column_name, 'not_null' AS rule FROM website_pageviews WHERE website_session_id IS NULL
UNION ALL
SELECT 'website_pageviews' AS table_name, CAST(website_pageview_id AS BIGINT) AS row_key, 'pageview_url' AS column_name, 'not_null' AS rule FROM website_pageviews WHERE pageview_url IS NULL
UNION ALL
SELECT 'website_pageviews', CAST(website_pageview_id AS BIGINT), 'pageview_url', 'max_length' FROM website_pageviews WHERE length(pageview_url) > 45
UNION ALL
SELECT 'website_pageviews', CAST(website_pageview_id AS BIGINT), 'website_pageview_id', 'primary_key' FROM website_pageviews WHERE website_pageview_id IN (SELECT website_pageview_id FROM website_pageviews WHERE website_pageview_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'order_id' AS column_name, 'not_null' AS rule FROM shop_orders WHERE order_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM shop_orders WHERE created_at IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'website_session_id' AS column_name, 'not_null' AS rule FROM shop_orders WHERE website_session_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'user_id' AS column_name, 'not_null' AS rule FROM shop_orders WHERE user_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'primary_product_id' AS column_name, 'not_null' AS rule FROM shop_orders WHERE primary_product_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'items_purchased' AS column_name, 'not_null' AS rule FROM shop_orders WHERE items_purchased IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'price_usd' AS column_name, 'not_null' AS rule FROM shop_orders WHERE price_usd IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS row_key, 'cogs_usd' AS column_name, 'not_null' AS rule FROM shop_orders WHERE cogs_usd IS NULL
UNION ALL
SELECT 'shop_orders', CAST(order_id AS BIGINT), 'order_id', 'primary_key' FROM shop_orders WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'order_item_id' AS column_name, 'not_null' AS rule FROM order_items WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM order_items WHERE created_at IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'order_id' AS column_name, 'not_null' AS rule FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'is_primary_item' AS column_name, 'not_null' AS rule FROM order_items WHERE is_primary_item IS NULL
UNION ALL
SELECT 'order_items', CAST(order_item_id AS BIGINT), 'is_primary_item', 'max_length' FROM order_items WHERE length(is_primary_item) > 45
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'price_usd' AS column_name, 'not_null' AS rule FROM order_items WHERE price_usd IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS row_key, 'cogs_usd' AS column_name, 'not_null' AS rule FROM order_items WHERE cogs_usd IS NULL
UNION ALL
SELECT 'order_items', CAST(order_item_id AS BIGINT), 'order_item_id', 'primary_key' FROM order_items WHERE order_item_id IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'order_item_refunds' AS table_name, CAST(order_item_refund_id AS BIGINT) AS row_key, 'order_item_refund_id' AS column_name, 'not_null' AS rule FROM order_item_refunds WHERE order_item_refund_id IS NULL
UNION ALL
SELECT 'order_item_refunds' AS table_name, CAST(order_item_refund_id AS BIGINT) AS row_key, 'created_at' AS column_name, 'not_null' AS rule FROM order_item_refunds WHERE created_at IS NULL
UNION ALL
SELECT 'order_item_refunds' AS table_name, CAST(order_item_refund_id AS BIGINT) AS row_key, 'order_item_id' AS column_name, 'not_null' AS rule FROM order_item_refunds WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_item_refunds' AS table_name, CAST(order_item_refund_id AS BIGINT) AS row_key, 'order_id' AS column_name, 'not_null' AS rule FROM order_item_refunds WHERE order_id IS NULL
UNION ALL
SELECT 'order_item_refunds' AS table_name, CAST(order_item_refund_id AS BIGINT) AS row_key, 'refund_amount_usd' AS column_name, 'not_null' AS rule FROM order_item_refunds WHERE refund_amount_usd IS NULL
UNION ALL
SELECT 'order_item_refunds', CAST(order_item_refund_id AS BIGINT), 'order_item_refund_id', 'primary_key' FROM order_item_refunds WHERE order_item_refund_id IN (SELECT order_item_refund_id FROM order_item_refunds WHERE order_item_refund_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
