-- Sessions whose device type is neither 'mobile' nor 'desktop'.
SELECT website_session_id, device_type FROM website_sessions
WHERE device_type IS NOT NULL AND device_type NOT IN ('mobile', 'desktop')
