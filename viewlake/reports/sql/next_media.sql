-- The three most common successors of each media.
-- uses: transitions
SELECT source AS media_id, target AS next_media_id,
       (row_number() OVER (PARTITION BY source ORDER BY weight DESC, target))::INT AS rank,
       weight AS transitions, weight / sum(weight) OVER (PARTITION BY source) AS share
FROM transitions QUALIFY rank <= 3
