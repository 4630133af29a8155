-- Staged sessions: decoded repeat flag, defaulted source and campaign, calendar buckets.
SELECT website_session_id, created_at, user_id,
       is_repeat_session = 'MQ==' AS is_repeat_session,
       coalesce(utm_source, 'direct') AS utm_source,
       coalesce(utm_campaign, 'none') AS utm_campaign,
       utm_content, device_type, http_referer,
       CAST(created_at AS DATE) AS session_date,
       CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS session_week,
       CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS session_month,
       CAST(year(created_at) AS INTEGER) AS session_year
FROM website_sessions
