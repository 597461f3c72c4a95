-- The valid cursor values in the answers.
-- uses: fetched_elements
WITH texts AS (
    SELECT feed, resource,
           element ->> CASE feed WHEN 'events' THEN '$.received_at' WHEN 'visitor_list' THEN '$.last_active_at'
                                 ELSE '$.date' END AS text
    FROM fetched_elements
)
SELECT replace(t.feed, 'visitor_list', 'visitors') AS feed,
       CASE WHEN t.feed <> 'visitor_list' THEN resource END AS media_id,
       CASE t.feed WHEN 'media_stats_daily' THEN parse_date(text)::TIMESTAMP ELSE parse_instant(text) END AS mark
FROM texts t WHERE mark IS NOT NULL
