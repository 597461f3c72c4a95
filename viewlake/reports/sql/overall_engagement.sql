-- The reported overall engagement of the newest run.
-- uses: latest_curves, dim_media
SELECT DISTINCT media_id, title, snapshot_date, overall_engagement FROM latest_curves
LEFT JOIN dim_media USING (media_id)
