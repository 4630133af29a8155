-- One labelled row count per raw table.
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'website_sessions', count(*) FROM website_sessions
UNION ALL SELECT 'website_pageviews', count(*) FROM website_pageviews
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_item_refunds', count(*) FROM order_item_refunds
UNION ALL SELECT 'forecasts', count(*) FROM forecasts
UNION ALL SELECT 'stargazers', count(*) FROM stargazers
UNION ALL SELECT 'branches', count(*) FROM branches
