SELECT * FROM raw_daily_stats WHERE ingest_date IS DISTINCT FROM (SELECT max(ingest_date) FROM raw_daily_stats)
