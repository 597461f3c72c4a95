-- Positions as a percentage of the video.
-- uses: latest_curves
SELECT media_id, position, snapshot_date,
       100 * position / greatest(count(*) OVER (PARTITION BY media_id) - 1, 1) AS position_pct, engagement
FROM latest_curves
