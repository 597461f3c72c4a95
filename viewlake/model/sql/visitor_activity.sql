-- Each visitor's plays, media, and first and last play.
-- uses: plays
SELECT visitor_key AS visitor_id, count(*) AS event_count, count(DISTINCT media_id) AS media_count,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM plays GROUP BY visitor_key
