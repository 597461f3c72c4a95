-- How often a play of one media is followed by a play of another.
-- uses: traceable_plays
SELECT source, target, count(*) AS weight
FROM (
    SELECT lag(media_id) OVER (PARTITION BY visitor_key ORDER BY received_at, event_key) AS source, media_id AS target
    FROM traceable_plays
)
WHERE source <> target GROUP BY ALL
