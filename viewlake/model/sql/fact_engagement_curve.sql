-- One row per position of every curve, and one without a position for an empty curve.
WITH points AS (
    SELECT *, unnest(CASE WHEN len(engagement_data) > 0 THEN range(len(engagement_data)) ELSE [NULL] END) AS place
    FROM raw_engagement
)
SELECT media_id, ingest_date AS snapshot_date, place::INT AS position, engagement_data[place + 1] AS engagement,
       rewatch_data[place + 1] AS rewatch, points.engagement AS overall_engagement
FROM points
