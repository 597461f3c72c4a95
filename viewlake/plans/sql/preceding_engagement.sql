SELECT * FROM raw_engagement WHERE ingest_date IS DISTINCT FROM (SELECT max(ingest_date) FROM raw_media)
