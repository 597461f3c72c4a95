-- The size, media and plays of each gold table.
-- uses: dim_date, dim_visitor, fact_media_engagement, fact_media_cumulative, fact_engagement_curve
SELECT 'dim_media' AS table_name, count(*) AS row_count, count(DISTINCT media_id) AS media_count,
       NULL::BIGINT AS play_count FROM dim_media
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
UNION ALL SELECT 'dim_visitor', count(*), NULL, NULL FROM dim_visitor
UNION ALL SELECT 'fact_media_daily', count(*), count(DISTINCT media_id), sum(play_count)::BIGINT FROM fact_media_daily
UNION ALL SELECT 'fact_media_engagement', count(*), count(DISTINCT media_id), sum(play_count)::BIGINT
          FROM fact_media_engagement
UNION ALL SELECT 'fact_media_cumulative', count(*), count(DISTINCT media_id), sum(play_count)::BIGINT
          FROM fact_media_cumulative
UNION ALL SELECT 'fact_engagement_curve', count(*), count(DISTINCT media_id), NULL FROM fact_engagement_curve
