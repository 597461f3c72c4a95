-- The location and device of each visitor's newest play.
-- uses: newest_plays
SELECT visitor_key AS visitor_id, ip_address, country, region, city, browser, platform, is_mobile FROM newest_plays
