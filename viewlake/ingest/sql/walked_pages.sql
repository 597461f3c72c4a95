-- The pages that each walk asks for, one after the other. A page that was not recorded is empty.
-- uses: request_outcomes
WITH RECURSIVE asked(feed, resource, page) AS (
    SELECT DISTINCT feed, resource, 1::BIGINT FROM api_responses WHERE feed IN ('events', 'visitor_list')
    UNION ALL
    SELECT feed, resource, page + 1 FROM asked JOIN request_outcomes USING (feed, resource, page)
    WHERE ok AND length >= 100
)
SELECT feed, resource, page, coalesce(ok, true) AS ok, CASE WHEN ok IS NULL THEN 0 WHEN ok THEN length END AS length,
       content
FROM asked LEFT JOIN request_outcomes USING (feed, resource, page)
