-- The size of each table behind the dashboard.
-- uses: overview_kpis, rolling_daily_trend, media_comparison, cumulative_plays_series, audience_kpis, top_countries
-- uses: top_platforms, watch_depth_histogram, normalized_curve, overall_engagement, daily_vs_cumulative_gap
SELECT 'overview/totals' AS table_name, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'overview/trend', count(*) FROM rolling_daily_trend
UNION ALL SELECT 'comparison/media', count(*) FROM media_comparison
UNION ALL SELECT 'comparison/lifetime_plays', count(*) FROM cumulative_plays_series
UNION ALL SELECT 'audience/totals', count(*) FROM audience_kpis
UNION ALL SELECT 'audience/countries', count(*) FROM top_countries
UNION ALL SELECT 'audience/platforms', count(*) FROM top_platforms
UNION ALL SELECT 'audience/watch_depth', count(*) FROM watch_depth_histogram
UNION ALL SELECT 'engagement/curves', count(*) FROM normalized_curve
UNION ALL SELECT 'engagement/overall', count(*) FROM overall_engagement
UNION ALL SELECT 'quality/daily_vs_lifetime', count(*) FROM daily_vs_cumulative_gap
