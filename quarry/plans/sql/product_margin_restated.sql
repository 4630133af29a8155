-- Margin as sold, at the list prices of each sale, and at the price list of 2025-01-01.
WITH e AS (
  SELECT product_id, valid_from, category, list_price_usd - unit_cost_usd AS m,
         lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
  FROM (SELECT * FROM product_prices QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY product_price_id DESC) = 1)),
i AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.product_id, e.category, o.price_usd - o.cogs_usd AS sold, e.m, e.product_id IS NOT NULL AS listed
  FROM order_items o LEFT JOIN e ON e.product_id = o.product_id AND o.created_at >= e.valid_from AND (e.valid_to IS NULL OR o.created_at < e.valid_to))
SELECT month, i.product_id, i.category, count(*) AS units_sold, CAST(count(*) FILTER (listed) AS BIGINT) AS units_listed,
       CAST(sum(sold) AS DECIMAL(17,2)) AS margin_sold, CAST(coalesce(sum(i.m), 0) AS DECIMAL(17,2)) AS margin_listed,
       CAST(count(*) * any_value(b.m) AS DECIMAL(17,2)) AS margin_restated
FROM i LEFT JOIN e b ON b.product_id = i.product_id AND b.valid_from <= TIMESTAMP '2025-01-01' AND (b.valid_to IS NULL OR b.valid_to > TIMESTAMP '2025-01-01')
GROUP BY 1, 2, 3
