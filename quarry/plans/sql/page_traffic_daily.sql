-- Pageviews and distinct sessions per day and exact page URL.
SELECT CAST(created_at AS DATE) AS pageview_date, pageview_url,
       CAST(count(*) AS BIGINT) AS pageviews, CAST(count(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM website_pageviews GROUP BY ALL
