-- The curves that the recorded run lands.
-- uses: answered_objects
SELECT resource AS media_id, DATE '2026-06-04' AS ingest_date,
       unnest(from_json(element, '{"engagement": "DOUBLE", "engagement_data": ["DOUBLE"], "rewatch_data": ["DOUBLE"]}'))
FROM answered_objects WHERE feed = 'media_engagement'
