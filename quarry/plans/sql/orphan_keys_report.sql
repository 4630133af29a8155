-- Orphan child rows and distinct orphan keys for each undeclared foreign key of the shop.
SELECT 'shop_orders' AS child_table, 'website_session_id' AS child_column, 'website_sessions' AS parent_table,
       (SELECT count(*) FROM shop_orders) AS child_rows,
       count(*) AS orphan_rows, count(DISTINCT c.website_session_id) AS orphan_keys
FROM shop_orders c WHERE c.website_session_id IS NOT NULL
  AND c.website_session_id NOT IN (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL)
UNION ALL
SELECT 'website_pageviews', 'website_session_id', 'website_sessions', (SELECT count(*) FROM website_pageviews),
       count(*), count(DISTINCT c.website_session_id)
FROM website_pageviews c WHERE c.website_session_id IS NOT NULL
  AND c.website_session_id NOT IN (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders', 'primary_product_id', 'products', (SELECT count(*) FROM shop_orders),
       count(*), count(DISTINCT c.primary_product_id)
FROM shop_orders c WHERE c.primary_product_id IS NOT NULL
  AND c.primary_product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'product_id', 'products', (SELECT count(*) FROM order_items),
       count(*), count(DISTINCT c.product_id)
FROM order_items c WHERE c.product_id IS NOT NULL
  AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders', (SELECT count(*) FROM order_items),
       count(*), count(DISTINCT c.order_id)
FROM order_items c WHERE c.order_id IS NOT NULL
  AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_item_refunds', 'order_id', 'shop_orders', (SELECT count(*) FROM order_item_refunds),
       count(*), count(DISTINCT c.order_id)
FROM order_item_refunds c WHERE c.order_id IS NOT NULL
  AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_item_refunds', 'order_item_id', 'order_items', (SELECT count(*) FROM order_item_refunds),
       count(*), count(DISTINCT c.order_item_id)
FROM order_item_refunds c WHERE c.order_item_id IS NOT NULL
  AND c.order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)
