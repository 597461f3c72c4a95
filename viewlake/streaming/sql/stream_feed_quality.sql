-- Defective event records per run and requested media.
SELECT ingest_date, path_media_id, count(*) AS records,
       count(*) FILTER (event_key IS NULL) AS null_keys,
       count(*) FILTER (coalesce(visitor_key, '') = '') AS anonymous,
       count(*) FILTER (parse_instant(received_at) IS NULL) AS bad_times,
       count(*) FILTER (percent_viewed IS NULL OR percent_viewed NOT BETWEEN 0 AND 1) AS bad_depths,
       count(*) FILTER (media_id IS DISTINCT FROM path_media_id) AS other_media
FROM raw_events GROUP BY ALL
