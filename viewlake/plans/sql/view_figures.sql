-- The rows, plays and latest day of each gold view.
-- uses: gold_build
SELECT table_name AS view_name, row_count, play_count,
       CASE table_name WHEN 'dim_media' THEN (SELECT max(as_of_date) FROM dim_media)
                       WHEN 'dim_date' THEN (SELECT max(date) FROM dim_date)
                       WHEN 'fact_media_daily' THEN (SELECT max(date) FROM fact_media_daily)
                       WHEN 'fact_media_engagement' THEN (SELECT max(date) FROM fact_media_engagement)
                       WHEN 'fact_media_cumulative' THEN (SELECT max(snapshot_date) FROM fact_media_cumulative)
                       WHEN 'fact_engagement_curve' THEN (SELECT max(snapshot_date) FROM fact_engagement_curve)
       END AS latest_date
FROM gold_build
