-- The latest statement of each media-day. Nulls sort last, so they lose ties.
-- uses: typed_daily_stats
SELECT * FROM typed_daily_stats
QUALIFY row_number() OVER (
    PARTITION BY media_id, date
    ORDER BY ingest_date DESC, load_count DESC, play_count DESC, hours_watched DESC) = 1
