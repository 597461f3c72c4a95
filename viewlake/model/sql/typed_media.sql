-- A run lands one snapshot per media, so typing them is all that silver does.
-- uses: silver_media
SELECT * FROM silver_media
