-- Plays, depth and watch time per media, visitor and day.
-- uses: plays
SELECT media_id, visitor_key AS visitor_id, date, count(*) AS play_count,
       avg(percent_viewed) * 100 AS watched_percent, max(percent_viewed) * 100 AS max_watched_percent,
       sum(watch_seconds) AS total_watch_time_seconds,
       min(received_at) AS first_play_at, max(received_at) AS last_play_at
FROM plays GROUP BY ALL
