-- Plays with their estimated watch time.
-- uses: plays
SELECT event_key, media_id, visitor_key, received_at, percent_viewed, watch_seconds,
       ip_address, country, region, city, browser, platform, is_mobile
FROM plays
