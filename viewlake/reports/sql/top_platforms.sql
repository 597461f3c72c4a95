-- The eight platforms with the most visitors.
-- uses: newest_plays
SELECT *, (row_number() OVER (ORDER BY visitors DESC, platform))::INT AS rank
FROM (SELECT coalesce(platform, 'Unknown') AS platform, count(*) AS visitors FROM newest_plays GROUP BY 1)
QUALIFY rank <= 8
