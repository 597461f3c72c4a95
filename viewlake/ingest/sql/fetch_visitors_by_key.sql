-- The activity in each looked-up profile.
-- uses: visitor_lookups
SELECT visitor_key, status, profile IS NOT NULL AS found, parse_instant(active) AS last_active_at,
       parse_count(loads) AS load_count, parse_count(played) AS play_count
FROM (
    SELECT *, profile ->> 'last_active_at' AS active, profile ->> 'load_count' AS loads,
           profile ->> 'play_count' AS played
    FROM visitor_lookups
)
