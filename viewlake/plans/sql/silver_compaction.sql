-- The winning rows of the restated feeds per run, which are all that their compacted files hold.
-- uses: silver_events, silver_visitors, silver_daily_stats
SELECT table_name, ingest_date, count(*) AS rows_before, count(*) AS rows_after, sum(play_count)::BIGINT AS play_count
FROM (
    SELECT 'visitors' AS table_name, ingest_date, play_count FROM silver_visitors
    UNION ALL SELECT 'media_stats_daily', ingest_date, play_count FROM silver_daily_stats
    UNION ALL SELECT 'events', ingest_date, NULL FROM silver_events
)
GROUP BY ALL
