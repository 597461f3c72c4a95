-- Totals per media over the reporting period.
-- uses: report_date_window, dim_media
SELECT media_id, title, duration_seconds / 60 AS duration_minutes,
       coalesce(sum(load_count), 0)::BIGINT AS loads, coalesce(sum(play_count), 0)::BIGINT AS plays,
       coalesce(sum(play_count), 0) / nullif(sum(load_count), 0) AS play_rate,
       coalesce(sum(hours_watched), 0) AS hours_watched, sum(unique_visitors)::BIGINT AS visitor_days
FROM report_date_window LEFT JOIN dim_media USING (media_id)
GROUP BY ALL
