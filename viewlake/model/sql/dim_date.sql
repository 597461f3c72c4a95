-- The default calendar, widened to every media-day and event.
-- uses: typed_daily_stats, silver_events
WITH used AS (
    SELECT date FROM typed_daily_stats
    UNION ALL SELECT received_at::DATE FROM silver_events
    UNION ALL VALUES (DATE '2024-01-01'), (DATE '2027-12-31')
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM used
)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, (dayofweek(date) + 1)::INT AS day_of_week,
       dayname(date) AS day_name, weekofyear(date)::INT AS week_of_year, month(date)::INT AS month,
       monthname(date) AS month_name, quarter(date)::INT AS quarter, year(date)::INT AS year,
       isodow(date) >= 6 AS is_weekend
FROM days
