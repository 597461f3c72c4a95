-- The whole seconds during which each play is taken to have run; the end is exclusive.
-- uses: plays
SELECT event_key, media_id, visitor_key, date_trunc('second', received_at) AS started_at,
       started_at + to_seconds(ceil(least(percent_viewed, 1) * duration_seconds)) AS ended_at
FROM plays
WHERE received_at IS NOT NULL AND percent_viewed > 0 AND duration_seconds > 0
