-- By brute force: at the start of each play, all of the visitor's plays that are running.
-- uses: play_spans
SELECT p.visitor_key AS visitor_id, count(*) AS peak_plays, p.started_at AS peak_at
FROM play_spans p JOIN play_spans o
  ON o.visitor_key = p.visitor_key AND o.started_at <= p.started_at AND p.started_at < o.ended_at
WHERE p.visitor_key <> ''
GROUP BY p.visitor_key, p.event_key, p.started_at
HAVING peak_plays >= 3
QUALIFY row_number() OVER (PARTITION BY p.visitor_key ORDER BY peak_plays DESC, peak_at) = 1
