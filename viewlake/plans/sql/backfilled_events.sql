-- The events that the recorded run lands.
-- uses: answered_objects
SELECT unnest(from_json(element, '{
           "event_key": "TEXT", "media_id": "TEXT", "visitor_key": "TEXT", "received_at": "TEXT",
           "percent_viewed": "DOUBLE", "ip": "TEXT", "country": "TEXT", "region": "TEXT", "city": "TEXT",
           "user_agent_details": {"browser": "TEXT", "platform": "TEXT", "mobile": "BOOLEAN"},
           "conversion_type": "TEXT", "embed_url": "TEXT", "lat": "DOUBLE", "lon": "DOUBLE", "org": "TEXT",
           "email": "TEXT", "media_url": "TEXT", "media_name": "TEXT"}')),
       resource AS path_media_id, DATE '2026-06-04' AS ingest_date
FROM answered_objects WHERE feed = 'events'
