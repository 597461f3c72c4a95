-- Summed daily counters and plays against the newest lifetime totals.
-- uses: silver_daily_stats, latest_snapshot, plays
WITH sums AS (
    SELECT m.media_id, title,
           (SELECT coalesce(sum(load_count), 0)::BIGINT FROM silver_daily_stats d WHERE d.media_id = m.media_id)
               AS daily_loads,
           c.load_count AS cumulative_loads,
           (SELECT coalesce(sum(play_count), 0)::BIGINT FROM silver_daily_stats d WHERE d.media_id = m.media_id)
               AS daily_plays,
           c.play_count AS cumulative_plays,
           (SELECT count(*) FROM plays p WHERE p.media_id = m.media_id) AS event_plays
    FROM dim_media m LEFT JOIN latest_snapshot c ON c.media_id = m.media_id
)
SELECT *, (daily_plays - cumulative_plays) / nullif(cumulative_plays, 0) AS play_gap FROM sums
