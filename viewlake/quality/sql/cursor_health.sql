-- Each per-media cursor against the newest value landed.
-- uses: saved_cursors
WITH paired AS (
    SELECT feed, media_id, max(watermark) AS watermark, max(landed) AS newest_landed
    FROM (
        SELECT feed, media_id, watermark, NULL AS landed FROM saved_cursors
        WHERE feed IN ('media_stats_daily', 'events')
        UNION ALL SELECT 'media_stats_daily', media_id, NULL, parse_date(date)::TIMESTAMP FROM raw_daily_stats
        UNION ALL SELECT 'events', path_media_id, NULL, parse_instant(received_at) FROM raw_events
    ) GROUP BY feed, media_id
)
SELECT *, (watermark::DATE - newest_landed::DATE)::INT AS days_ahead,
       CASE WHEN watermark IS NULL THEN 'missing' WHEN newest_landed IS NULL THEN 'no_data'
            WHEN watermark > newest_landed THEN 'ahead' WHEN watermark < newest_landed THEN 'behind'
            ELSE 'current' END AS status
FROM paired
