-- The counts of a backfill.
-- uses: per_media_pulls
SELECT *, bool_and(errors = 0) OVER () AS committed
FROM (
    SELECT feed, media_id, backfill_start AS start_date, requests, records, errors FROM per_media_pulls
    UNION ALL
    SELECT 'visitors', NULL, NULL, coalesce(max(requests), 1), coalesce(max(records), 0),
           count(*) FILTER (stop_reason = 'failed')
    FROM fetch_paged_feed WHERE feed = 'visitor_list' AND resource = 'account'
)
