-- Changes between successive statements of a media-day, by the day's age.
-- uses: typed_daily_stats
WITH statements AS (
    SELECT * FROM typed_daily_stats
    QUALIFY row_number() OVER (
        PARTITION BY media_id, date, ingest_date ORDER BY load_count DESC, play_count DESC, hours_watched DESC) = 1
)
SELECT (n.ingest_date - n.date)::INT AS age_days, count(*) AS comparisons,
       count(*) FILTER (n.load_count IS DISTINCT FROM o.load_count OR n.play_count IS DISTINCT FROM o.play_count
                        OR n.hours_watched IS DISTINCT FROM o.hours_watched) AS restated,
       coalesce(sum(n.load_count - o.load_count), 0)::BIGINT AS load_change,
       coalesce(sum(n.play_count - o.play_count), 0)::BIGINT AS play_change
FROM statements n ASOF JOIN statements o ON n.media_id = o.media_id AND n.date = o.date
    AND n.ingest_date > o.ingest_date
GROUP BY 1
