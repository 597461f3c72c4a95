-- Visitors by whether they have plays, a profile, and a profile as new as their plays.
-- uses: visitor_activity, silver_visitors
SELECT CASE WHEN visitor_key IS NULL THEN 'no_profile'
            WHEN visitor_id IS NULL THEN 'no_plays'
            WHEN last_active_at IS NULL OR last_active_at < last_seen_at THEN 'stale'
            ELSE 'current' END AS status,
       count(*) AS visitors, coalesce(sum(event_count), 0)::BIGINT AS plays
FROM visitor_activity FULL JOIN silver_visitors ON visitor_key = visitor_id
GROUP BY 1
