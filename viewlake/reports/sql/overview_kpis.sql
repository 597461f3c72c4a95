-- Totals over the reporting period.
-- uses: report_date_window
SELECT (SELECT greatest(max(date) - 180, min(date)) FROM silver_daily_stats) AS start_date, max(date) AS end_date,
       (SELECT max(ingest_date) FROM raw_media_stats) AS as_of_date,
       coalesce(sum(load_count), 0)::BIGINT AS loads, coalesce(sum(play_count), 0)::BIGINT AS plays,
       coalesce(sum(play_count), 0) / greatest(sum(load_count), 1) AS play_rate,
       coalesce(sum(hours_watched), 0) AS hours_watched
FROM report_date_window
