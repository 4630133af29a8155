-- One row per session with its pages in order of arrival, time on site and orders.
WITH v AS (
  SELECT website_session_id, count(*) AS pageviews,
         arg_min(split_part(pageview_url, '?', 1), website_pageview_id) AS landing_page,
         arg_max(split_part(pageview_url, '?', 1), website_pageview_id) AS exit_page,
         (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds
  FROM website_pageviews GROUP BY 1),
o AS (SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1)
SELECT s.website_session_id, CAST(s.created_at AS DATE) AS session_date, coalesce(s.utm_source, 'direct') AS utm_source,
       s.device_type, coalesce(v.pageviews, 0) AS pageviews, v.landing_page, v.exit_page, v.duration_seconds,
       coalesce(o.orders, 0) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(16,2)) AS revenue
FROM website_sessions s LEFT JOIN v USING (website_session_id) LEFT JOIN o USING (website_session_id)
