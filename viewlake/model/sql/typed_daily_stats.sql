-- Every statement of a media's day that has a valid date.
SELECT media_id, parse_date(r.date) AS date, load_count, play_count, hours_watched, ingest_date
FROM raw_daily_stats r
WHERE parse_date(r.date) IS NOT NULL
