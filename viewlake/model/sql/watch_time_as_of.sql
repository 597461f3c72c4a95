-- Watch time by the duration on the day of the play and by the latest one.
-- uses: plays, silver_media
WITH matched AS (
    SELECT p.media_id, percent_viewed, s.duration_seconds AS back_then, p.duration_seconds AS latest
    FROM plays p JOIN silver_media s USING (media_id)
    WHERE received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY s.ingest_date > p.date, abs(s.ingest_date - p.date)) = 1
)
SELECT media_id, count(*) AS plays, sum(percent_viewed * back_then) AS as_of_seconds,
       sum(percent_viewed * latest) AS latest_seconds,
       count(*) FILTER (back_then IS DISTINCT FROM latest) AS affected_plays
FROM matched GROUP BY media_id
