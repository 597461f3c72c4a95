-- The latest profile of each visitor. Nulls sort last, so they lose ties.
-- uses: typed_visitors
SELECT * FROM typed_visitors
QUALIFY row_number() OVER (
    PARTITION BY visitor_key
    ORDER BY ingest_date DESC, last_active_at DESC, created_at DESC, load_count DESC, play_count DESC,
             identifying_event_key DESC, last_event_key DESC, name DESC, email DESC, organization DESC,
             browser DESC, platform DESC) = 1
