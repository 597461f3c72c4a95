-- Every copy of a profile that has a key.
SELECT visitor_key, parse_instant(created_at) AS created_at, parse_instant(last_active_at) AS last_active_at,
       load_count, play_count, identifying_event_key, last_event_key,
       visitor_identity.name AS name, visitor_identity.email AS email, visitor_identity.org AS organization,
       user_agent_details.browser AS browser, user_agent_details.platform AS platform, ingest_date
FROM raw_visitors
WHERE visitor_key IS NOT NULL
