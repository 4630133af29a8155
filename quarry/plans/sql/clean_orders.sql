-- Staged orders: exact margin and calendar buckets.
SELECT order_id, created_at, website_session_id, user_id, primary_product_id, items_purchased,
       price_usd, cogs_usd,
       CAST(price_usd - cogs_usd AS DECIMAL(7,2)) AS margin_usd,
       CAST(created_at AS DATE) AS order_date,
       CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS order_week,
       CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS order_month,
       CAST(year(created_at) AS INTEGER) AS order_year
FROM shop_orders
