-- One running total of starts and ends per media.
-- uses: play_spans
WITH edges AS (
    SELECT media_id, started_at AS moment, 1 AS step FROM play_spans
    UNION ALL SELECT media_id, ended_at, -1 FROM play_spans
), levels AS (
    SELECT media_id, sum(step) OVER (PARTITION BY media_id ORDER BY moment)::BIGINT AS peak_plays, moment AS peak_at
    FROM edges
)
SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY peak_plays DESC, peak_at) = 1
