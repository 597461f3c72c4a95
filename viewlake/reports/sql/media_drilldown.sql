-- The daily history of the media with the most lifetime plays.
-- uses: fact_media_daily, fact_media_engagement
WITH leader AS (
    SELECT media_id FROM raw_media_stats ORDER BY ingest_date DESC, play_count DESC NULLS LAST, media_id LIMIT 1
), seen AS (
    SELECT media_id, date, count(*) AS visitors, sum(play_count)::BIGINT AS event_plays,
           sum(total_watch_time_seconds) AS watch_seconds
    FROM fact_media_engagement GROUP BY ALL
)
SELECT media_id, date, load_count, play_count, play_rate, hours_watched,
       coalesce(visitors, 0) AS visitors, coalesce(event_plays, 0) AS event_plays, watch_seconds
FROM fact_media_daily FULL JOIN seen USING (media_id, date)
WHERE media_id IN (FROM leader)
