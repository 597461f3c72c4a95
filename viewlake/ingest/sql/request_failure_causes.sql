-- The recorded requests that failed or brought nothing usable, and why.
-- uses: request_outcomes
SELECT feed, resource, page, attempts, seconds, last_status,
       CASE WHEN last_status IS NULL THEN 'timeout'
            WHEN last_status IN (429, 502, 503, 504) THEN 'retries_exhausted'
            WHEN last_status = 401 THEN 'unauthorized'
            WHEN last_status = 403 THEN 'forbidden'
            WHEN last_status = 404 THEN 'not_found'
            WHEN last_status <> 200 THEN 'http_error'
            WHEN if(feed IN ('media_stats_daily', 'events', 'visitor_list'), length IS NULL, NOT is_object)
            THEN 'bad_body' END AS cause
FROM request_outcomes WHERE cause IS NOT NULL
