-- A backfill lands the visitor list.
-- uses: answered_profiles
SELECT * FROM answered_profiles WHERE is_listed
