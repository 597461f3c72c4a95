-- The JSON records that a run's per-media pulls bring.
-- uses: fetched_elements
SELECT * FROM (
    SELECT feed, resource, element FROM fetched_elements
    UNION ALL
    SELECT feed, resource, content FROM request_outcomes
    WHERE feed IN ('media', 'media_stats', 'media_engagement') AND page = 1 AND ok
)
WHERE json_type(element) = 'OBJECT' AND resource IN (SELECT resource FROM api_responses WHERE feed = 'media')
