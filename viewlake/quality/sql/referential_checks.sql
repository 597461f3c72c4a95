-- Fact rows without a media, and the two counts of visitors.
-- uses: fact_media_daily, fact_media_engagement, fact_media_cumulative, fact_engagement_curve, dim_visitor
WITH orphans AS (
    SELECT * FROM (
        SELECT 'fact_media_daily' AS check_name, media_id FROM fact_media_daily
        UNION ALL SELECT 'fact_media_engagement', media_id FROM fact_media_engagement
        UNION ALL SELECT 'fact_media_cumulative', media_id FROM fact_media_cumulative
        UNION ALL SELECT 'fact_engagement_curve', media_id FROM fact_engagement_curve
    ) ANTI JOIN dim_media USING (media_id)
), checks AS (
    SELECT check_name, count(media_id) AS violations, count(DISTINCT media_id) AS missing_media
    FROM (VALUES ('fact_media_daily'), ('fact_media_engagement'), ('fact_media_cumulative'), ('fact_engagement_curve'))
         facts(check_name)
    LEFT JOIN orphans USING (check_name) GROUP BY check_name
    UNION ALL
    SELECT 'dim_visitor', abs(count(DISTINCT visitor_id) - (SELECT count(*) FROM dim_visitor)), NULL
    FROM fact_media_engagement
)
SELECT *, violations = 0 AS passed FROM checks
