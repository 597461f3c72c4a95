-- The rows of each exported gold table.
-- uses: gold_build
SELECT table_name, row_count FROM gold_build
