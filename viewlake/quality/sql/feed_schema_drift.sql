-- The kinds of value that each field of each feed takes.
WITH bodies AS (
    SELECT feed, CASE WHEN json_valid(body) THEN body::JSON END AS content FROM api_responses WHERE status = 200
), elements AS (
    SELECT feed, unnest(CASE json_type(content) WHEN 'ARRAY' THEN json_extract(content, '$[*]') ELSE [content] END)
        AS element
    FROM bodies
), objects AS (
    SELECT feed, element, row_number() OVER () AS id, count(*) OVER (PARTITION BY feed) AS of_feed
    FROM elements WHERE json_type(element) = 'OBJECT'
), members AS (
    SELECT feed, id, of_feed, unnest(json_keys(element)) AS field, unnest(json_type(element, '$.*')) AS type,
           generate_subscripts(json_keys(element), 1) AS place
    FROM objects
), last_members AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY id, field)
)
SELECT feed, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
            ELSE 'number' END AS kind,
       count(*) AS records, count(*) / any_value(of_feed) AS share
FROM last_members GROUP BY ALL
