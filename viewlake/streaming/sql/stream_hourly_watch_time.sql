-- Plays and watch time per channel and hour.
-- uses: plays
SELECT channel, date_trunc('hour', received_at) AS hour_start, count(*) AS plays, sum(watch_seconds) AS watch_seconds
FROM plays WHERE received_at IS NOT NULL GROUP BY ALL
