-- Monthly performance per project, per channel and in total.
-- uses: silver_daily_stats, dim_media
SELECT date_trunc('month', date)::DATE AS month_start,
       CASE grouping(channel, project_id) WHEN 0 THEN 'project' WHEN 1 THEN 'channel' ELSE 'total' END AS level,
       channel, project_id, count(DISTINCT media_id) AS media_count,
       coalesce(sum(load_count), 0)::BIGINT AS loads, coalesce(sum(play_count), 0)::BIGINT AS plays,
       coalesce(sum(play_count), 0) / nullif(sum(load_count), 0) AS play_rate,
       coalesce(sum(hours_watched), 0) AS hours_watched
FROM silver_daily_stats JOIN dim_media USING (media_id)
GROUP BY month_start, ROLLUP (channel, project_id)
