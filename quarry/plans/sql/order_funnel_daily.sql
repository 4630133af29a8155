-- Sessions per landing day and page, and how many of them saw each step's page.
WITH p AS (SELECT *, split_part(pageview_url, '?', 1) AS page FROM website_pageviews),
s AS (
  SELECT website_session_id, arg_min(created_at, website_pageview_id) AS landed, arg_min(page, website_pageview_id) AS landing_page,
         bool_or(page = '/products') AS a, bool_or(page = '/cart') AS b, bool_or(page = '/shipping') AS c,
         bool_or(page IN ('/billing', '/billing-2')) AS d, bool_or(page = '/thank-you-for-your-order') AS e
  FROM p GROUP BY 1)
SELECT CAST(landed AS DATE) AS date, landing_page, count(*) AS sessions,
       count(*) FILTER (a) AS products, count(*) FILTER (b) AS cart, count(*) FILTER (c) AS shipping,
       count(*) FILTER (d) AS billing, count(*) FILTER (e) AS thank_you
FROM s GROUP BY ALL
