-- The cursors that are ahead of the landed data, or have none, and where they go back to.
-- uses: cursor_health
SELECT feed, media_id, watermark AS previous, newest_landed AS watermark
FROM cursor_health
WHERE status IN ('ahead', 'no_data')
