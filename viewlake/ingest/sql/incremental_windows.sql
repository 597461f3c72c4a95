-- The dates to ask for on 2026-06-04, from stored metadata.
-- uses: dim_media, saved_cursors
WITH pulls AS (
    SELECT media_id, coalesce(created_at::DATE, DATE '2026-06-04') AS created,
           unnest(['media_stats_daily', 'events']) AS feed
    FROM dim_media
)
SELECT media_id, feed,
       CASE feed WHEN 'events' THEN greatest(created, DATE '2026-06-04' - 730) ELSE created END AS backfill_start,
       greatest(watermark::DATE - 3, backfill_start) AS start_date, DATE '2026-06-04' AS end_date
FROM pulls LEFT JOIN saved_cursors USING (feed, media_id)
