-- Each run's lifetime totals per media.
SELECT media_id, ingest_date, load_count, play_count, play_rate, hours_watched, engagement, visitors AS visitor_count
FROM raw_media_stats
