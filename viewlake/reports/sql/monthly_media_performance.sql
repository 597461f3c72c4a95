-- Performance per title and month.
-- uses: silver_daily_stats, dim_media
SELECT title, channel, year(date)::INT AS year, month(date)::INT AS month,
       sum(load_count)::BIGINT AS loads, sum(play_count)::BIGINT AS plays,
       sum(play_count) / nullif(sum(load_count), 0) AS play_rate, sum(hours_watched) AS hours_watched
FROM silver_daily_stats JOIN dim_media USING (media_id)
GROUP BY ALL
ORDER BY title NULLS FIRST, year, month
