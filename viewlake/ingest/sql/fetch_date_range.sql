-- The day records in each media's daily answer.
-- uses: fetched_elements, recorded_windows
WITH days AS (
    SELECT feed, resource AS media_id, position, element ->> 'date' AS day, element ->> 'load_count' AS loads,
           element ->> 'play_count' AS played, element ->> 'hours_watched' AS hours
    FROM fetched_elements WHERE feed = 'media_stats_daily'
)
SELECT media_id, position, start_date, parse_date(days.day) AS date, parse_count(loads) AS load_count,
       parse_count(played) AS play_count, parse_number(days.hours) AS hours_watched
FROM days JOIN recorded_windows USING (feed, media_id)
