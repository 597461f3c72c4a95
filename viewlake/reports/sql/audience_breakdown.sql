-- Visitors and plays for every subset of country, platform and browser.
-- uses: newest_plays
WITH labelled AS (
    SELECT coalesce(country, 'Unknown') AS country, coalesce(platform, 'Unknown') AS platform,
           coalesce(browser, 'Unknown') AS browser, plays_of_visitor
    FROM newest_plays
)
SELECT country, platform, browser, count(*) AS visitors, sum(plays_of_visitor)::BIGINT AS plays
FROM labelled GROUP BY CUBE (country, platform, browser) HAVING count(*) > 0
