-- The four equalities between silver and gold.
-- uses: fact_media_engagement, dim_visitor
SELECT *, silver = gold AS matches
FROM (VALUES
    ('events_silver_vs_gold_play_count',
     (SELECT count(*) FROM plays), (SELECT coalesce(sum(play_count), 0)::BIGINT FROM fact_media_engagement)),
    ('daily_play_count_silver_vs_gold',
     (SELECT coalesce(sum(play_count), 0)::BIGINT FROM silver_daily_stats),
     (SELECT coalesce(sum(play_count), 0)::BIGINT FROM fact_media_daily)),
    ('tracked_visitors_silver_vs_dim_visitor',
     (SELECT count(DISTINCT visitor_key) FROM plays), (SELECT count(*) FROM dim_visitor)),
    ('media_days_silver_vs_gold', (SELECT count(*) FROM silver_daily_stats), (SELECT count(*) FROM fact_media_daily))
) checks(check_name, silver, gold)
