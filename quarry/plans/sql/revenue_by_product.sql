-- Orders and whole-order revenue per primary product name.
SELECT p.product_name AS primary_product_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(o.price_usd) AS DECIMAL(16,2)) AS revenue
FROM shop_orders o LEFT JOIN products p ON o.primary_product_id = p.product_id
GROUP BY 1
