-- The tables that follow from the recorded backfill alone.
-- uses: both_layers over backfilled
SELECT * FROM both_layers_over_backfilled
