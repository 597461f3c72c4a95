-- uses: backfilled_media
SELECT * FROM raw_media UNION ALL BY NAME SELECT * FROM backfilled_media
