-- The size and ingest dates of each silver table.
-- uses: silver_media, silver_daily_stats, fact_engagement_curve, silver_events, silver_visitors, dim_date
SELECT 'media' AS table_name, count(*) AS row_count,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date FROM silver_media
UNION ALL SELECT 'media_stats_snapshot', count(*), min(ingest_date), max(ingest_date) FROM raw_media_stats
UNION ALL SELECT 'media_stats_daily', count(*), min(ingest_date), max(ingest_date) FROM silver_daily_stats
UNION ALL SELECT 'media_engagement', count(*), min(snapshot_date), max(snapshot_date) FROM fact_engagement_curve
UNION ALL SELECT 'events', count(*), min(ingest_date), max(ingest_date) FROM silver_events
UNION ALL SELECT 'visitors', count(*), min(ingest_date), max(ingest_date) FROM silver_visitors
UNION ALL SELECT 'date_dim', count(*), NULL, NULL FROM dim_date
