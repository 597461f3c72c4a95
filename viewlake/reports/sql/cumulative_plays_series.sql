-- Reported lifetime plays and their change between snapshots.
-- uses: fact_media_cumulative, dim_media
SELECT media_id, snapshot_date, title, play_count, lag(snapshot_date) OVER series AS previous_date,
       play_count - lag(play_count) OVER series AS plays_gained
FROM fact_media_cumulative LEFT JOIN dim_media USING (media_id)
WINDOW series AS (PARTITION BY media_id ORDER BY snapshot_date)
ORDER BY media_id, snapshot_date
