-- How far each walk went.
-- uses: walked_pages
SELECT feed, resource, max(page) AS requests, count(*) FILTER (length > 0) AS pages,
       coalesce(sum(length), 0)::BIGINT AS records,
       last(CASE WHEN NOT ok THEN 'failed' WHEN length IS NULL THEN 'not_array' WHEN length = 0 THEN 'empty'
           ELSE 'short' END
            ORDER BY page) AS stop_reason
FROM walked_pages GROUP BY ALL
