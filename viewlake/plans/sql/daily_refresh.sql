-- The tables that follow from the archive together with the recorded daily run.
-- uses: both_layers over refreshed
SELECT * FROM both_layers_over_refreshed
