-- Requests, records and errors of the five pulls that a run makes for each media.
-- uses: fetch_paged_feed, recorded_windows
WITH pulled AS (
    SELECT DISTINCT resource FROM api_responses WHERE feed = 'media'
), singles AS (
    SELECT unnest(['media', 'media_stats', 'media_engagement', 'media_stats_daily']) AS feed, resource, 1 AS page
    FROM pulled
), counted AS (
    SELECT feed, resource AS media_id, 1 AS requests,
           coalesce(CASE WHEN ok THEN if(feed = 'media_stats_daily', length, is_object::INT) END, 0) AS records,
           (ok IS NOT TRUE)::BIGINT AS errors
    FROM singles LEFT JOIN request_outcomes USING (feed, resource, page)
    UNION ALL
    SELECT 'events', p.resource, coalesce(requests, 1), coalesce(records, 0),
           coalesce(stop_reason = 'failed', false)::INT
    FROM pulled p LEFT JOIN fetch_paged_feed w ON w.feed = 'events' AND w.resource = p.resource
)
SELECT * FROM counted LEFT JOIN recorded_windows USING (feed, media_id)
