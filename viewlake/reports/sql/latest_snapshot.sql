-- The lifetime totals of the newest run.
-- uses: fact_media_cumulative
SELECT * FROM fact_media_cumulative QUALIFY snapshot_date = max(snapshot_date) OVER ()
