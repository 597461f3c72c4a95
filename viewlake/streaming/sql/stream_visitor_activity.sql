-- Each visitor's activity and newest play.
-- uses: visitor_activity, newest_plays
SELECT a.*, media_id AS last_media_id, country FROM visitor_activity a JOIN newest_plays ON visitor_key = visitor_id
