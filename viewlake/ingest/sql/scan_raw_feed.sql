-- The records on every recorded page of events, or one corrupt row for a page that has none to give.
WITH bodies AS (
    SELECT resource, CASE WHEN json_valid(body) THEN body::JSON END AS content
    FROM api_responses WHERE feed = 'events' AND status = 200 AND regexp_matches(body, '\S')
), listed AS (
    SELECT resource,
           CASE json_type(content) WHEN 'ARRAY' THEN json_extract(content, '$[*]')
               WHEN 'OBJECT' THEN [content] END AS elements
    FROM bodies
), found AS (
    SELECT resource,
           unnest(CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
                       THEN elements ELSE [NULL] END) AS element
    FROM listed
), texts AS (
    SELECT *, element ->> 'received_at' AS received, element ->> 'percent_viewed' AS viewed FROM found
)
SELECT DATE '2026-06-04' AS ingest_date, resource AS path_media_id, element IS NULL AS corrupt,
       element ->> 'event_key' AS event_key, element ->> 'media_id' AS media_id,
       element ->> 'visitor_key' AS visitor_key,
       parse_instant(received) AS received_at, parse_number(viewed) AS percent_viewed, element ->> 'city' AS city,
       element ->> '$.user_agent_details.browser' AS browser,
       try_cast(element ->> '$.user_agent_details.mobile' AS BOOLEAN) AS is_mobile
FROM texts
