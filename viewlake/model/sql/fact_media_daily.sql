-- Reported counters and the audience seen in events, per media-day.
-- uses: silver_daily_stats, media_day_audience
SELECT media_id, date, strftime(date, '%Y%m%d')::INT AS date_key, load_count, play_count,
       CASE WHEN load_count > 0 THEN play_count / load_count END AS play_rate, hours_watched,
       coalesce(unique_visitors, 0) AS unique_visitors, coalesce(event_count, 0) AS event_count
FROM silver_daily_stats LEFT JOIN media_day_audience USING (media_id, date)
