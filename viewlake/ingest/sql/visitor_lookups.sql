-- The outcome of looking up each visitor in the fetched events.
-- uses: visitor_refresh_keys
SELECT visitor_key, status, CASE WHEN ok AND is_object THEN content END AS profile
FROM visitor_refresh_keys LEFT JOIN request_outcomes ON feed = 'visitor_lookup' AND resource = visitor_key AND page = 1
