-- Monthly totals of the latest statements.
-- uses: silver_daily_stats
SELECT media_id, date_trunc('month', date)::DATE AS month_start, count(*) AS days,
       sum(load_count)::BIGINT AS loads, sum(play_count)::BIGINT AS plays,
       sum(play_count) / nullif(sum(load_count), 0) AS play_rate, sum(hours_watched) AS hours_watched
FROM silver_daily_stats GROUP BY ALL
