-- The profiles in the visitor list and in the lookups, in the columns of an archive.
-- uses: visitor_lookups
WITH found AS (
    SELECT true AS is_listed, element FROM fetched_elements WHERE feed = 'visitor_list' AND resource = 'account'
    UNION ALL SELECT false, profile FROM visitor_lookups
), texts AS (
    SELECT is_listed, unnest(from_json(element, '{
        "visitor_key": "TEXT", "created_at": "TEXT", "last_active_at": "TEXT", "load_count": "TEXT",
        "play_count": "TEXT", "identifying_event_key": "TEXT", "last_event_key": "TEXT",
        "visitor_identity": {"name": "TEXT", "email": "TEXT", "org": "TEXT"},
        "user_agent_details": {"browser": "TEXT", "platform": "TEXT", "mobile": "BOOLEAN"}}'))
    FROM found
)
SELECT * REPLACE (parse_count(load_count) AS load_count, parse_count(play_count) AS play_count),
       DATE '2026-06-04' AS ingest_date
FROM texts
