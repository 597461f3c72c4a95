-- The recorded calls summed up per feed.
-- uses: request_outcomes
SELECT feed, DATE '2026-06-04' AS run_date, count(*) AS calls, sum(attempts)::BIGINT AS attempts,
       count(*) FILTER (attempts > 1) AS retried_calls, count(*) FILTER (NOT ok) AS failed_calls,
       sum(CASE WHEN status NOT IN (401, 403, 404) THEN coalesce(length, is_object::INT) ELSE 0 END)::BIGINT AS records,
       sum(seconds) AS seconds
FROM request_outcomes GROUP BY feed
