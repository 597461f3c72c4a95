-- Keys that one run landed more than once.
WITH variants AS (SELECT *, count(*) AS repeats FROM raw_events WHERE event_key IS NOT NULL GROUP BY ALL)
SELECT ingest_date, event_key, sum(repeats)::BIGINT AS copies, count(*) AS variants, count(*) > 1 AS conflicting,
       ingest_date < max(ingest_date) OVER (PARTITION BY event_key) AS superseded
FROM variants GROUP BY ingest_date, event_key
QUALIFY copies > 1
