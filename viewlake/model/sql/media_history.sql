-- Runs of unchanged metadata as numbered versions.
-- uses: silver_media
WITH states AS (
    SELECT *, to_json({'t': title, 'd': duration_seconds, 'p': project_id, 's': status, 'a': archived})::TEXT AS state
    FROM silver_media
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY media_id ORDER BY ingest_date) AS changed FROM states
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY media_id ORDER BY ingest_date))::INT AS version FROM flagged
)
SELECT media_id, version, title, duration_seconds, project_id, status, archived, min(ingest_date) AS valid_from,
       lead(min(ingest_date)) OVER (PARTITION BY media_id ORDER BY version) AS valid_to, count(*) AS snapshots
FROM numbered
GROUP BY media_id, version, title, duration_seconds, project_id, status, archived
