-- Pageviews numbered 1..N by time, ties broken by pageview id.
SELECT CAST(row_number() OVER (ORDER BY created_at, website_pageview_id) AS BIGINT) AS pageview_seq,
       website_pageview_id, created_at, website_session_id, pageview_url
FROM website_pageviews
