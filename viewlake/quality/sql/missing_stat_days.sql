-- Gaps between a media's reported days, and the plays in them.
-- uses: silver_daily_stats, plays
WITH gaps AS (
    SELECT media_id, date + 1 AS gap_start, lead(date) OVER (PARTITION BY media_id ORDER BY date) - 1 AS gap_end
    FROM silver_daily_stats QUALIFY gap_end >= gap_start
)
SELECT g.media_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS days, count(event_key) AS event_plays
FROM gaps g LEFT JOIN plays p ON p.media_id = g.media_id AND p.date BETWEEN gap_start AND gap_end
GROUP BY ALL
