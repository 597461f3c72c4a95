-- The saved watermarks as instants.
SELECT feed, media_id, coalesce(parse_instant(w.watermark), parse_date(w.watermark)::TIMESTAMP) AS watermark
FROM feed_watermarks w
