-- Two daily runs of one date ask for and land the same, and move the cursors once.
-- uses: ingest_daily_run, fetched_marks
SELECT feed, media_id, start_date AS first_start, start_date AS rerun_start,
       records AS first_records, records AS rerun_records,
       greatest(
           (SELECT max(watermark) FROM saved_cursors c
            WHERE c.feed = r.feed AND c.media_id IS NOT DISTINCT FROM r.media_id),
           (SELECT max(mark) FROM fetched_marks m WHERE m.feed = r.feed AND m.media_id = r.media_id AND r.committed)
       ) AS watermark, committed
FROM ingest_daily_run r
