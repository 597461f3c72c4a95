-- Each media's newest metadata.
-- uses: silver_media
SELECT media_id, source_numeric_id, title, url, channel, created_at, updated_at, duration_seconds,
       project_id, project_name, status, ingest_date AS as_of_date
FROM silver_media
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY ingest_date DESC) = 1
