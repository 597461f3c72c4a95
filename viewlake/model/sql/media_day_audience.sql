-- Plays and unique visitors per media and day.
-- uses: plays
SELECT media_id, date, count(*) AS event_count, count(DISTINCT visitor_key) AS unique_visitors FROM plays GROUP BY ALL
