-- The counts and checks that a gold build logs.
-- uses: gold_build, reconcile_silver_gold, referential_checks
SELECT (SELECT coalesce(max(ingest_date), DATE '2026-06-04') FROM raw_media) AS run_date, *,
       expected = actual AS passed, (SELECT bool_and(matches) FROM reconcile_silver_gold) AS published
FROM (
    SELECT 'reconciliation' AS section, check_name AS name, silver AS expected, gold AS actual
    FROM reconcile_silver_gold
    UNION ALL SELECT 'referential', check_name, 0, violations FROM referential_checks
    UNION ALL SELECT 'count', table_name, NULL, row_count FROM gold_build
)
