-- The counts of a daily run.
-- uses: per_media_pulls, visitor_lookups
SELECT *, bool_and(errors = 0 OR feed = 'visitors') OVER () AS committed
FROM (
    SELECT feed, media_id, start_date, requests, records, errors FROM per_media_pulls
    UNION ALL
    SELECT 'visitors', NULL, NULL, count(*), count(profile), count(*) FILTER (status IS DISTINCT FROM 200)
    FROM visitor_lookups
)
