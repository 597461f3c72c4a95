-- The events that name a visitor and a tracked media.
-- uses: silver_events, dim_media
SELECT e.*, received_at::DATE AS date, m.channel, m.duration_seconds,
       percent_viewed * m.duration_seconds AS watch_seconds
FROM silver_events e JOIN dim_media m USING (media_id)
WHERE visitor_key IS NOT NULL
