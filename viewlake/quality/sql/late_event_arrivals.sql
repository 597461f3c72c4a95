-- Events by the days between their time and their first landing.
-- uses: typed_events
WITH arrivals AS (
    SELECT * FROM typed_events WHERE received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY ingest_date, received_at) = 1
), delays AS (
    SELECT (ingest_date - received_at::DATE)::INT AS delay_days, count(*) AS events
    FROM arrivals WHERE ingest_date > (SELECT min(ingest_date) FROM raw_events) GROUP BY 1
)
SELECT *, sum(events) OVER (ORDER BY delay_days) / sum(events) OVER () AS cumulative_share FROM delays
