-- Seven-row trailing means within the reporting period.
-- uses: report_date_window
SELECT media_id, date, avg(play_count) OVER recent AS plays_mean, avg(load_count) OVER recent AS loads_mean
FROM report_date_window
WINDOW recent AS (PARTITION BY media_id ORDER BY date ROWS 6 PRECEDING)
