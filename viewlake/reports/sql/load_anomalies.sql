-- Days far from the median of the same weekday in the six weeks before.
-- uses: silver_daily_stats
WITH days AS (
    SELECT * FROM silver_daily_stats WHERE load_count >= 0 AND date < (SELECT max(date) FROM silver_daily_stats)
)
SELECT d.media_id, d.date, d.load_count, median(e.load_count) AS expected_loads,
       2 * (sqrt(d.load_count + 0.375) - sqrt(expected_loads + 0.375)) AS score
FROM days d JOIN days e ON e.media_id = d.media_id AND d.date - e.date IN (7, 14, 21, 28, 35, 42)
GROUP BY d.media_id, d.date, d.load_count
HAVING count(*) >= 3 AND abs(score) >= 4 AND (d.load_count >= 2 * expected_loads OR d.load_count <= expected_loads / 2)
