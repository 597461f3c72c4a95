-- uses: backfilled_daily_stats
SELECT * FROM raw_daily_stats UNION ALL BY NAME SELECT * FROM backfilled_daily_stats
