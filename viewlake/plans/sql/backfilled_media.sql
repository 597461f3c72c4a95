-- The metadata that the recorded run lands.
-- uses: answered_objects
SELECT unnest(from_json(element, '{
           "hashed_id": "TEXT", "id": "BIGINT", "name": "TEXT", "description": "TEXT", "duration": "DOUBLE",
           "created": "TEXT", "updated": "TEXT", "project": {"id": "BIGINT", "name": "TEXT"},
           "share_link": "TEXT", "status": "TEXT", "type": "TEXT", "archived": "BOOLEAN"}')),
       DATE '2026-06-04' AS ingest_date
FROM answered_objects WHERE feed = 'media' AND (element ->> 'hashed_id') IS NOT NULL
