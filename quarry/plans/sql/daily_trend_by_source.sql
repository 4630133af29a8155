-- Daily sales over search-engine sessions, their orders and those orders' refunds.
WITH cs AS (SELECT * FROM website_sessions WHERE coalesce(utm_source, 'direct') IN ('gsearch', 'bsearch')),
co AS (SELECT * FROM shop_orders WHERE website_session_id IN (SELECT website_session_id FROM cs)),
cr AS (SELECT * FROM order_item_refunds WHERE order_id IN (SELECT order_id FROM co)),
s AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n FROM cs GROUP BY 1),
o AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS n, sum(price_usd) AS revenue FROM co GROUP BY 1),
r AS (SELECT CAST(created_at AS DATE) AS d, sum(refund_amount_usd) AS amount FROM cr GROUP BY 1)
SELECT s.d AS date, CAST(s.n AS BIGINT) AS total_sessions, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       ((20000 * CAST(coalesce(o.n, 0) AS HUGEINT) + s.n) // (2 * s.n)) / 100.0 AS conversion_rate,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(16,2)) AS revenue,
       CAST(coalesce(r.amount, 0) AS DECIMAL(16,2)) AS refund_amount,
       CAST(coalesce(o.revenue, 0) - coalesce(r.amount, 0) AS DECIMAL(17,2)) AS net_revenue
FROM s LEFT JOIN o ON s.d = o.d LEFT JOIN r ON s.d = r.d
