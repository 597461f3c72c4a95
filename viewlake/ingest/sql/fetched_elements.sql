-- The elements of every array that a run receives.
-- uses: walked_pages
SELECT feed, resource, unnest(range(length))::INT AS position, unnest(json_extract(content, '$[*]')) AS element
FROM (
    SELECT feed, resource, length, content FROM walked_pages
    UNION ALL
    SELECT feed, resource, length, content FROM request_outcomes WHERE feed = 'media_stats_daily' AND page = 1 AND ok
)
WHERE length > 0
