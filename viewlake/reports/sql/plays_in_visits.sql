-- Plays with the number of the visit that they belong to.
-- uses: traceable_plays
WITH paused AS (
    SELECT *, coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER timeline) > 1800e6, true) AS starts_visit
    FROM traceable_plays WINDOW timeline AS (PARTITION BY visitor_key ORDER BY received_at, event_key)
)
SELECT *, (sum(starts_visit::INT) OVER (PARTITION BY visitor_key ORDER BY received_at, event_key))::INT AS visit_number
FROM paused
