-- Each gain of the lifetime counter next to the daily plays between its two snapshots.
-- uses: cumulative_plays_series, silver_daily_stats
SELECT s.media_id, snapshot_date, previous_date, plays_gained,
       coalesce(sum(d.play_count), 0)::BIGINT AS daily_plays, plays_gained - daily_plays AS unexplained_plays
FROM cumulative_plays_series s
LEFT JOIN silver_daily_stats d ON d.media_id = s.media_id AND d.date >= previous_date AND d.date < snapshot_date
WHERE previous_date IS NOT NULL
GROUP BY s.media_id, snapshot_date, previous_date, plays_gained
