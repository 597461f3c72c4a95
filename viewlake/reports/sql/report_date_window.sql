-- The media-day fact on its newest day and the 180 before.
-- uses: fact_media_daily
SELECT * FROM fact_media_daily QUALIFY date >= max(date) OVER () - 180
