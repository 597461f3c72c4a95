-- The visitors in the fetched events.
-- uses: fetched_elements
SELECT DISTINCT element ->> 'visitor_key' AS visitor_key FROM fetched_elements
WHERE feed = 'events' AND visitor_key <> ''
