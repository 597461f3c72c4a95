-- The eight browsers with the most visitors.
-- uses: newest_plays
SELECT *, (row_number() OVER (ORDER BY visitors DESC, browser))::INT AS rank
FROM (SELECT coalesce(browser, 'Unknown') AS browser, count(*) AS visitors FROM newest_plays GROUP BY 1)
QUALIFY rank <= 8
