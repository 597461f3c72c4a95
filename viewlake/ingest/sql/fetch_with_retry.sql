-- The outcome of every recorded request.
-- uses: request_outcomes
SELECT feed, resource, page, attempts, status, ok, (2 ** (attempts - 1) - 1)::INT AS wait_seconds,
       CASE WHEN ok THEN body END AS body
FROM request_outcomes
