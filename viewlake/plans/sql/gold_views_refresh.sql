-- What the views show without the last run of the metadata, and with it.
-- uses: view_figures over preceding, view_figures
SELECT 'before' AS stage, * FROM view_figures_over_preceding
UNION ALL SELECT 'after', * FROM view_figures
