-- A daily run adds the looked-up profiles, not the visitor list.
-- uses: answered_profiles
SELECT * FROM raw_visitors UNION ALL BY NAME SELECT * FROM answered_profiles WHERE NOT is_listed
