-- uses: backfilled_engagement
SELECT * FROM raw_engagement UNION ALL BY NAME SELECT * FROM backfilled_engagement
