-- Product table: per product sold, with refunds matched through the item id.
WITH i AS (
  SELECT product_id, count(*) AS units_sold, count(DISTINCT order_id) AS orders_with_product,
         count(*) FILTER (WHERE is_primary_item = 'MQ==') AS times_as_primary,
         count(*) FILTER (WHERE is_primary_item <> 'MQ==') AS times_as_cross_sell,
         sum(price_usd) AS revenue, sum(cogs_usd) AS cogs, sum(price_usd - cogs_usd) AS margin
  FROM order_items GROUP BY product_id),
r AS (
  SELECT i.product_id, count(*) AS refund_count, sum(r.refund_amount_usd) AS refund_amount
  FROM order_item_refunds r JOIN order_items i ON r.order_item_id = i.order_item_id
  GROUP BY i.product_id),
j AS (
  SELECT i.*, coalesce(r.refund_count, 0) AS refund_count, coalesce(r.refund_amount, 0) AS refund_amount,
         CAST(i.margin * 100 AS HUGEINT) AS m, CAST(i.revenue * 100 AS HUGEINT) AS rv
  FROM i LEFT JOIN r ON i.product_id = r.product_id)
SELECT j.product_id, p.product_name,
       CAST(units_sold AS BIGINT) AS units_sold,
       CAST(orders_with_product AS BIGINT) AS orders_with_product,
       CAST(times_as_primary AS BIGINT) AS times_as_primary,
       CAST(times_as_cross_sell AS BIGINT) AS times_as_cross_sell,
       CAST(revenue AS DECIMAL(16,2)) AS revenue,
       CAST(cogs AS DECIMAL(16,2)) AS cogs,
       CAST(margin AS DECIMAL(17,2)) AS margin,
       CASE WHEN rv = 0 THEN NULL
            ELSE sign(m) * sign(rv) * ((20000 * abs(m) + abs(rv)) // (2 * abs(rv))) / 100.0 END AS margin_pct,
       CAST(refund_count AS BIGINT) AS refund_count,
       CAST(refund_amount AS DECIMAL(16,2)) AS refund_amount,
       ((20000 * CAST(refund_count AS HUGEINT) + units_sold) // (2 * units_sold)) / 100.0 AS refund_rate
FROM j LEFT JOIN products p ON j.product_id = p.product_id
