-- Visitor-days with their media-day's play rate.
-- uses: visitor_day_engagement, fact_media_daily
SELECT media_id, visitor_id, date, strftime(date, '%Y%m%d')::INT AS date_key, v.play_count, d.play_rate,
       watched_percent, max_watched_percent, total_watch_time_seconds, first_play_at, last_play_at
FROM visitor_day_engagement v LEFT JOIN fact_media_daily d USING (media_id, date)
