-- The three full pulls of each media.
-- uses: request_outcomes
WITH asked AS (
    SELECT unnest(['media', 'media_stats', 'media_engagement']) AS feed, resource, 1 AS page
    FROM (SELECT DISTINCT resource FROM api_responses WHERE feed = 'media')
)
SELECT feed, resource AS media_id, coalesce(attempts, 0) AS attempts, status, coalesce(ok AND is_object, false) AS found
FROM asked LEFT JOIN request_outcomes USING (feed, resource, page)
