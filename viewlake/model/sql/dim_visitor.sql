-- Each visitor's activity, newest whereabouts and profile totals.
-- uses: visitor_activity, visitor_last_event, silver_visitors
SELECT visitor_id, ip_address, country, region, city,
       coalesce(p.created_at, a.first_seen_at) AS first_seen_at,
       coalesce(p.last_active_at, a.last_seen_at) AS last_active_at,
       p.load_count AS total_loads, p.play_count AS total_plays,
       event_count AS tracked_event_count, media_count AS tracked_media_count, e.browser, e.platform, is_mobile
FROM visitor_activity a
JOIN visitor_last_event e USING (visitor_id)
LEFT JOIN silver_visitors p ON p.visitor_key = visitor_id
