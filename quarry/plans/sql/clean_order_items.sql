-- Staged order items: product name, decoded primary flag, exact margin.
SELECT i.order_item_id, i.created_at, i.order_id, i.product_id, p.product_name,
       i.is_primary_item = 'MQ==' AS is_primary_item,
       i.price_usd, i.cogs_usd,
       CAST(i.price_usd - i.cogs_usd AS DECIMAL(7,2)) AS margin_usd
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
