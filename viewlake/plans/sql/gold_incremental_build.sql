-- An update must end with the tables of a full build.
-- uses: gold_build
SELECT * FROM gold_build
