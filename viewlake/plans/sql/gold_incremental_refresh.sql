-- By brute force: the fact built with the last run, less the fact built without it.
-- uses: fact_media_daily over earlier, fact_media_daily
WITH changed AS (SELECT * FROM fact_media_daily EXCEPT SELECT * FROM fact_media_daily_over_earlier)
SELECT media_id, date, if(o.date_key IS NULL, 'insert', 'update') AS change,
       n.load_count, n.play_count, n.hours_watched, n.unique_visitors, n.event_count
FROM changed n LEFT JOIN fact_media_daily_over_earlier o USING (media_id, date)
