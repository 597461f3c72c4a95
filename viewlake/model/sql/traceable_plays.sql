-- The plays that have a real visitor key and a time.
-- uses: plays
SELECT * FROM plays WHERE visitor_key <> '' AND received_at IS NOT NULL
