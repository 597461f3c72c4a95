-- The landmarks of each newest curve.
-- uses: latest_curves
WITH points AS (
    SELECT *, lag(engagement) OVER along - engagement AS fall, first_value(engagement) OVER along AS opening
    FROM latest_curves WINDOW along AS (PARTITION BY media_id ORDER BY position)
)
SELECT media_id, count(position)::INT AS positions,
       first(position ORDER BY fall DESC, position) FILTER (fall > 0) AS drop_position,
       max(fall) FILTER (fall > 0) AS drop_size,
       min(position) FILTER (opening > 0 AND engagement <= opening / 2) AS half_position,
       first(position ORDER BY rewatch DESC, position) FILTER (rewatch > 0) AS rewatch_position
FROM points GROUP BY media_id
