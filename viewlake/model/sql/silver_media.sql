-- Metadata snapshots, typed and flattened, with the channel that the title names.
SELECT hashed_id AS media_id, ingest_date, id AS source_numeric_id, name AS title,
       CASE WHEN contains(lower(name), 'youtube') THEN 'YouTube'
            WHEN contains(lower(name), 'facebook') THEN 'Facebook'
            ELSE 'Unknown' END AS channel,
       description, duration AS duration_seconds,
       parse_instant(created) AS created_at, parse_instant(updated) AS updated_at,
       project.id AS project_id, project.name AS project_name, share_link AS url, status, type, archived
FROM raw_media
