-- Plays per embedding host.
-- uses: plays
SELECT nullif(regexp_extract(lower(embed_url), '^https?://([^/:?#]*)', 1), '') AS site, count(*) AS plays,
       count(DISTINCT visitor_key) AS visitors, count(DISTINCT media_id) AS media_count,
       100 * avg(percent_viewed) AS watched_percent, count(*) FILTER (conversion_type <> '') AS conversions
FROM plays GROUP BY 1
