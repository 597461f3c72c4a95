-- The ten countries with the most visitors.
-- uses: newest_plays
SELECT *, (row_number() OVER (ORDER BY visitors DESC, country))::INT AS rank
FROM (SELECT coalesce(country, 'Unknown') AS country, count(*) AS visitors FROM newest_plays GROUP BY 1)
QUALIFY rank <= 10
