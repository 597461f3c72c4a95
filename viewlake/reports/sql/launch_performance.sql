-- Plays in each media's first days; null until those days are over.
-- uses: silver_daily_stats, dim_media
WITH aged AS (
    SELECT media_id, title, created_at::DATE AS launched_on, play_count, date - launched_on AS day,
           (SELECT max(date) FROM silver_daily_stats) - launched_on AS age
    FROM dim_media LEFT JOIN silver_daily_stats USING (media_id)
    WHERE created_at IS NOT NULL
)
SELECT media_id, title, launched_on,
       CASE WHEN age >= 7 THEN coalesce(sum(play_count) FILTER (day BETWEEN 0 AND 6), 0) END::BIGINT AS plays_7d,
       CASE WHEN age >= 28 THEN coalesce(sum(play_count) FILTER (day BETWEEN 0 AND 27), 0) END::BIGINT AS plays_28d,
       CASE WHEN age >= 90 THEN coalesce(sum(play_count) FILTER (day BETWEEN 0 AND 89), 0) END::BIGINT AS plays_90d
FROM aged
GROUP BY media_id, title, launched_on, age
