-- The rows of each gold view.
-- uses: gold_build
SELECT table_name AS view_name, row_count FROM gold_build
