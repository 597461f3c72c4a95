-- The curve positions, dated by the run that landed them.
-- uses: fact_engagement_curve
SELECT * RENAME (snapshot_date AS ingest_date) FROM fact_engagement_curve
