-- Each recorded request after retries, with its body as JSON where it is JSON.
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY feed, resource, page ORDER BY attempt) AS number,
           coalesce(status NOT IN (429, 502, 503, 504), true) AS is_final
    FROM api_responses QUALIFY number <= 5
), used AS (
    SELECT * FROM tried
    QUALIFY number <= coalesce(min(number) FILTER (is_final) OVER (PARTITION BY feed, resource, page), 5)
), ended AS (
    SELECT feed, resource, page, count(*)::INT AS attempts, sum(seconds) AS seconds,
           last(status ORDER BY number) AS last_status,
           max(status) FILTER (is_final) AS status, max(body) FILTER (is_final) AS body
    FROM used GROUP BY ALL
)
SELECT *, coalesce(status = 200, false) AS ok, CASE WHEN json_valid(body) THEN body::JSON END AS content,
       CASE WHEN json_type(content) = 'ARRAY' THEN json_array_length(content)::BIGINT END AS length,
       coalesce(json_type(content) = 'OBJECT', false) AS is_object
FROM ended
