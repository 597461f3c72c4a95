-- The curve positions of the newest run.
-- uses: fact_engagement_curve
SELECT * FROM fact_engagement_curve QUALIFY snapshot_date = max(snapshot_date) OVER ()
