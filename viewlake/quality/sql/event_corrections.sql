-- Field by field, each event's copy from its first run against that from its last.
-- uses: silver_events
WITH earliest AS (
    SELECT * FROM typed_events
    QUALIFY row_number() OVER (
        PARTITION BY event_key
        ORDER BY ingest_date, media_id DESC, visitor_key DESC, received_at DESC, percent_viewed DESC,
                 ip_address DESC, country DESC, region DESC, city DESC, browser DESC, platform DESC, is_mobile DESC,
                 conversion_type DESC, embed_url DESC, latitude DESC, longitude DESC, organization DESC, email DESC,
                 media_url DESC, media_name DESC) = 1
), old_values AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM earliest)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (event_key, ingest_date))))
), new_values AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT FROM silver_events)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (event_key, ingest_date))))
)
SELECT field, count(*) AS compared, count(*) FILTER (o.value <> n.value) AS changed,
       count(*) FILTER (o.value IS NULL AND n.value IS NOT NULL) AS filled,
       count(*) FILTER (o.value IS NOT NULL AND n.value IS NULL) AS blanked
FROM old_values o JOIN new_values n USING (event_key, field)
WHERE o.ingest_date < n.ingest_date GROUP BY field
