-- The latest copy of each event. Nulls sort last, so they lose ties.
-- uses: typed_events
SELECT * FROM typed_events
QUALIFY row_number() OVER (
    PARTITION BY event_key
    ORDER BY ingest_date DESC, media_id DESC, visitor_key DESC, received_at DESC, percent_viewed DESC,
             ip_address DESC, country DESC, region DESC, city DESC, browser DESC, platform DESC, is_mobile DESC,
             conversion_type DESC, embed_url DESC, latitude DESC, longitude DESC, organization DESC, email DESC,
             media_url DESC, media_name DESC) = 1
