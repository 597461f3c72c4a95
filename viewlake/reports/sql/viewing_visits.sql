-- One row per visit.
-- uses: plays_in_visits
SELECT visitor_key AS visitor_id, visit_number, min(received_at) AS started_at, max(received_at) AS last_play_at,
       first(media_id ORDER BY received_at, event_key) AS entry_media_id,
       last(media_id ORDER BY received_at, event_key) AS exit_media_id,
       count(*) AS plays, count(DISTINCT media_id) AS media_count
FROM plays_in_visits GROUP BY ALL
