-- Daily sales on session days; each fact on its own date; conversion rounded half away from zero.
WITH s AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n FROM website_sessions GROUP BY 1),
o AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n, sum(items_purchased) AS items,
             sum(price_usd) AS revenue, sum(cogs_usd) AS cogs, sum(price_usd - cogs_usd) AS margin
      FROM shop_orders GROUP BY 1),
r AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n, sum(refund_amount_usd) AS amount
      FROM order_item_refunds GROUP BY 1)
SELECT s.d AS date,
       CAST(s.n AS BIGINT) AS total_sessions,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.items, 0) AS BIGINT) AS items_sold,
       ((20000 * CAST(coalesce(o.n, 0) AS HUGEINT) + s.n) // (2 * s.n)) / 100.0 AS conversion_rate,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(16,2)) AS revenue,
       CAST(coalesce(o.cogs, 0) AS DECIMAL(16,2)) AS cogs,
       CAST(coalesce(o.margin, 0) AS DECIMAL(17,2)) AS margin,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_refunds,
       CAST(coalesce(r.amount, 0) AS DECIMAL(16,2)) AS refund_amount,
       CAST(coalesce(o.revenue, 0) - coalesce(r.amount, 0) AS DECIMAL(17,2)) AS net_revenue
FROM s LEFT JOIN o ON s.d = o.d LEFT JOIN r ON s.d = r.d
