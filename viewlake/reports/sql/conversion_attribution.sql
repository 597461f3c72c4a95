-- Credit for the plays up to each viewer's first conversion.
-- uses: traceable_plays
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_key ORDER BY received_at, event_key) AS step FROM traceable_plays
), paths AS (
    SELECT *, min(step) FILTER (conversion_type <> '') OVER (PARTITION BY visitor_key) AS last_step
    FROM steps QUALIFY step <= last_step
), touches AS (
    SELECT media_id, bool_or(step = 1) AS opens, bool_or(step = last_step) AS closes,
           1 / count(*) OVER (PARTITION BY visitor_key) AS part
    FROM paths GROUP BY visitor_key, media_id
)
SELECT media_id, count(*) AS paths, count(*) FILTER (opens) AS first_touch, count(*) FILTER (closes) AS last_touch,
       sum(part) AS shared
FROM touches GROUP BY media_id
