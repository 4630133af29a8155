-- Orders, revenue and margin per order month.
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(price_usd) AS DECIMAL(16,2)) AS revenue,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(17,2)) AS margin
FROM shop_orders GROUP BY 1
