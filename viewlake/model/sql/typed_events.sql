-- Every copy of an event that has a key.
SELECT event_key, media_id, visitor_key, parse_instant(received_at) AS received_at, percent_viewed,
       ip AS ip_address, country, region, city,
       user_agent_details.browser AS browser, user_agent_details.platform AS platform,
       user_agent_details.mobile AS is_mobile, conversion_type, embed_url,
       lat AS latitude, lon AS longitude, org AS organization, email, media_url, media_name, ingest_date
FROM raw_events
WHERE event_key IS NOT NULL
