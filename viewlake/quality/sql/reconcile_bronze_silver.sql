-- By brute force: each run's records, and the distinct keys landed up to it.
WITH landed AS (
    SELECT 'events' AS feed, ingest_date, event_key AS key FROM raw_events
    UNION ALL SELECT 'visitors', ingest_date, visitor_key FROM raw_visitors
    UNION ALL SELECT 'media_stats_daily', ingest_date, parse_date(date) || media_id FROM raw_daily_stats
), grid AS (
    SELECT run_date, unnest(['events', 'visitors', 'media_stats_daily']) AS feed
    FROM (SELECT DISTINCT ingest_date AS run_date FROM landed)
)
SELECT run_date, g.feed, count(*) FILTER (ingest_date = run_date) AS bronze_records,
       CASE WHEN g.feed <> 'media_stats_daily'
            THEN count(DISTINCT [key]) FILTER (ingest_date = run_date) END AS bronze_distinct_keys,
       count(DISTINCT key) AS silver_rows
FROM grid g LEFT JOIN landed l ON l.feed = g.feed AND ingest_date <= run_date
GROUP BY run_date, g.feed
