-- Per run and field, the event records in which it is neither null nor empty.
-- uses: typed_events
WITH counted AS (
    SELECT ingest_date, count(*) AS records, count(nullif(COLUMNS(* EXCLUDE (event_key, ingest_date))::VARCHAR, ''))
    FROM typed_events
    GROUP BY ingest_date
)
SELECT ingest_date, field, records, filled, filled / records AS share,
       filled / records - lag(filled / records) OVER (PARTITION BY field ORDER BY ingest_date) AS share_change
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (ingest_date, records)) INTO NAME field VALUE filled)
