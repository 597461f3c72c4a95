-- The size and plays of every silver and gold table.
-- uses: silver_full_rebuild, gold_build
SELECT 'silver' AS layer, table_name, row_count,
       CASE table_name WHEN 'media_stats_snapshot' THEN (SELECT sum(play_count) FROM raw_media_stats)
                       WHEN 'media_stats_daily' THEN (SELECT sum(play_count) FROM silver_daily_stats)
                       WHEN 'visitors' THEN (SELECT sum(play_count) FROM silver_visitors) END::BIGINT AS play_count
FROM silver_full_rebuild
UNION ALL
SELECT 'gold', table_name, row_count, play_count FROM gold_build
