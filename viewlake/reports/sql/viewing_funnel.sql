-- Viewers per media by the deepest quarter that they reached.
-- uses: plays
SELECT media_id, count(DISTINCT visitor_key) AS viewers,
       count(DISTINCT visitor_key) FILTER (percent_viewed >= 0.25) AS reached_25,
       count(DISTINCT visitor_key) FILTER (percent_viewed >= 0.5) AS reached_50,
       count(DISTINCT visitor_key) FILTER (percent_viewed >= 0.75) AS reached_75,
       count(DISTINCT visitor_key) FILTER (percent_viewed >= 1) AS reached_100,
       count(DISTINCT visitor_key) FILTER (conversion_type <> '') AS converted
FROM plays GROUP BY media_id
