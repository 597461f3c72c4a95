-- Events without the fields that stay in silver.
-- uses: silver_events
SELECT event_key, media_id, visitor_key, received_at, percent_viewed,
       ip_address, country, region, city, browser, platform, is_mobile
FROM silver_events
