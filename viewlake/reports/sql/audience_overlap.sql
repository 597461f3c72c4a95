-- By brute force: the five media that share the most viewers with each media.
-- uses: plays
WITH audiences AS (
    SELECT media_id, visitor_key, count(*) OVER (PARTITION BY media_id) AS size
    FROM plays WHERE visitor_key <> '' GROUP BY media_id, visitor_key
)
SELECT a.media_id, b.media_id AS other_media_id,
       (row_number() OVER (PARTITION BY a.media_id ORDER BY count(*) DESC, b.media_id))::INT AS rank,
       count(*) AS shared_visitors, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.visitor_key = b.visitor_key AND a.media_id <> b.media_id
GROUP BY a.media_id, b.media_id, a.size, b.size
QUALIFY rank <= 5
