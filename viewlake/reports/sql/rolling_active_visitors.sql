-- By brute force: distinct viewers in the days up to each day with plays.
-- uses: traceable_plays
WITH active AS (
    SELECT DISTINCT visitor_key, date, min(date) OVER (PARTITION BY visitor_key) AS first_date FROM traceable_plays
)
SELECT d.date, count(DISTINCT visitor_key) FILTER (first_date = d.date) AS new_visitors,
       count(DISTINCT visitor_key) FILTER (a.date = d.date) AS visitors_1d,
       count(DISTINCT visitor_key) FILTER (a.date > d.date - 7) AS visitors_7d,
       count(DISTINCT visitor_key) AS visitors_28d
FROM (SELECT DISTINCT date FROM active) d JOIN active a ON a.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
