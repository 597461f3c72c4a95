-- Estimated against reported hours, on the days that have both.
-- uses: silver_daily_stats, plays
WITH estimates AS (SELECT media_id, date, sum(watch_seconds / 3600) AS estimate FROM plays GROUP BY ALL)
SELECT media_id, count(*) AS days, sum(hours_watched) AS reported_hours, sum(estimate) AS estimated_hours,
       sum(estimate) / nullif(sum(hours_watched), 0) AS ratio
FROM silver_daily_stats JOIN estimates USING (media_id, date)
WHERE hours_watched IS NOT NULL AND estimate IS NOT NULL
GROUP BY media_id
