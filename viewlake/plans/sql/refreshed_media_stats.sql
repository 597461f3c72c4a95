-- uses: backfilled_media_stats
SELECT * FROM raw_media_stats UNION ALL BY NAME SELECT * FROM backfilled_media_stats
