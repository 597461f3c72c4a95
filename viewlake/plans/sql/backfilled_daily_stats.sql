-- The daily counters that the recorded run lands.
-- uses: answered_objects
SELECT * REPLACE (parse_count(load_count) AS load_count, parse_count(play_count) AS play_count)
FROM (
    SELECT resource AS media_id, DATE '2026-06-04' AS ingest_date,
           unnest(from_json(element, '{"date": "TEXT", "load_count": "TEXT", "play_count": "TEXT",
                                       "hours_watched": "DOUBLE"}'))
    FROM answered_objects WHERE feed = 'media_stats_daily'
)
