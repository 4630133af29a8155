-- Staged pageviews with their calendar day.
SELECT website_pageview_id, created_at, website_session_id, pageview_url,
       CAST(created_at AS DATE) AS pageview_date
FROM website_pageviews
