-- What the last run's keys add to and replace among those of the other runs.
-- uses: typed_daily_stats, fact_engagement_curve, typed_events, typed_visitors
WITH landed AS (
    SELECT 'media' AS table_name, ingest_date || hashed_id AS key, ingest_date FROM raw_media
    UNION ALL SELECT 'media_stats_snapshot', ingest_date || media_id, ingest_date FROM raw_media_stats
    UNION ALL SELECT 'media_stats_daily', date || media_id, ingest_date FROM typed_daily_stats
    UNION ALL SELECT 'media_engagement', concat(snapshot_date, position, '/', media_id), snapshot_date
    FROM fact_engagement_curve
    UNION ALL SELECT 'events', event_key, ingest_date FROM typed_events
    UNION ALL SELECT 'visitors', visitor_key, ingest_date FROM typed_visitors
), keyed AS (
    SELECT table_name, key, bool_or(ingest_date <> run_date) AS was_stored, max(ingest_date) = max(run_date) AS from_run
    FROM (SELECT *, (SELECT max(ingest_date) FROM raw_media) AS run_date FROM landed)
    GROUP BY table_name, key
)
SELECT table_name, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (NOT was_stored) AS inserted,
       count(*) FILTER (was_stored AND from_run) AS replaced, count(key) AS rows_after
FROM (VALUES ('media'), ('media_stats_snapshot'), ('media_stats_daily'), ('media_engagement'), ('events'), ('visitors'))
     names(table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
