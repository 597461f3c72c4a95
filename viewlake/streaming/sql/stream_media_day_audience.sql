-- What the batch computation gives for all records.
-- uses: media_day_audience
SELECT * FROM media_day_audience
