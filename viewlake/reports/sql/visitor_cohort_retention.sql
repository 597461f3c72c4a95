-- Returning viewers per weekly cohort.
-- uses: traceable_plays
WITH weeks AS (
    SELECT visitor_key, date_trunc('week', date)::DATE AS week,
           date_trunc('week', min(date) OVER (PARTITION BY visitor_key))::DATE AS cohort_week
    FROM traceable_plays
), sizes AS (
    SELECT cohort_week, count(DISTINCT visitor_key) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT visitor_key) AS visitors,
       cohort_size, count(DISTINCT visitor_key) / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
