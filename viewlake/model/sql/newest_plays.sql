-- Each visitor's newest play, with the number of all their plays.
-- uses: plays
SELECT *, count(*) OVER (PARTITION BY visitor_key) AS plays_of_visitor
FROM plays
QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY received_at DESC NULLS LAST, event_key DESC) = 1
