-- The latest copy of each event.
-- uses: silver_events
SELECT event_key, media_id, visitor_key, received_at, percent_viewed, country, conversion_type, ingest_date
FROM silver_events
