-- Visitors, countries and mobile share.
-- uses: newest_plays
SELECT count(*) AS visitors, count(DISTINCT country) AS countries, avg(is_mobile::INT) AS mobile_share FROM newest_plays
