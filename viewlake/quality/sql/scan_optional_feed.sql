-- What the silver stage would do with each feed on each day.
WITH landed AS (
    SELECT ingest_date, 'media' AS feed FROM raw_media
    UNION ALL SELECT ingest_date, 'media_stats' FROM raw_media_stats
    UNION ALL SELECT ingest_date, 'media_stats_daily' FROM raw_daily_stats
    UNION ALL SELECT ingest_date, 'media_engagement' FROM raw_engagement
    UNION ALL SELECT ingest_date, 'events' FROM raw_events
    UNION ALL SELECT ingest_date, 'visitors' FROM raw_visitors
), grid AS (
    SELECT run_date,
           unnest(['media', 'media_stats', 'media_stats_daily', 'media_engagement', 'events', 'visitors']) AS feed
    FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM landed)
), decided AS (
    SELECT run_date, g.feed, count(ingest_date) AS records,
           CASE WHEN records > 0 THEN 'merge' WHEN g.feed IN ('events', 'visitors') THEN 'skip'
               ELSE 'fail' END AS action
    FROM grid g LEFT JOIN landed l ON ingest_date = run_date AND l.feed = g.feed
    GROUP BY run_date, g.feed
)
SELECT *, bool_and(action <> 'fail') OVER (PARTITION BY run_date) AS runnable FROM decided
