-- The events that a backfill on 2026-06-04 could get.
-- uses: silver_events, incremental_windows
SELECT event_key, media_id, visitor_key, received_at, backfill_start AS window_start
FROM silver_events JOIN incremental_windows USING (media_id)
WHERE feed = 'events' AND received_at::DATE BETWEEN backfill_start AND end_date
