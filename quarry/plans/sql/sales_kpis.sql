-- Headline card over all orders.
SELECT CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(price_usd), 0) AS DECIMAL(16,2)) AS revenue,
       CAST(coalesce(sum(price_usd - cogs_usd), 0) AS DECIMAL(17,2)) AS margin,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         sign(CAST(sum(price_usd) * 100 AS HUGEINT))
         * ((2 * abs(CAST(sum(price_usd) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100.0 END AS avg_order_value
FROM shop_orders
