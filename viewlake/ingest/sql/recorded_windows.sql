-- The dates to ask for on 2026-06-04, from that run's own metadata answers.
-- uses: request_outcomes, saved_cursors
WITH described AS (
    SELECT r.resource AS media_id, CASE WHEN ok AND is_object THEN content ->> 'created' END AS text
    FROM (SELECT DISTINCT resource FROM api_responses) r
    LEFT JOIN request_outcomes o ON o.feed = 'media' AND o.resource = r.resource AND page = 1
), pulls AS (
    SELECT media_id, coalesce(parse_instant(text)::DATE, DATE '2026-06-04') AS created,
           unnest(['media_stats_daily', 'events']) AS feed
    FROM described
)
SELECT media_id, feed,
       CASE feed WHEN 'events' THEN greatest(created, DATE '2026-06-04' - 730) ELSE created END AS backfill_start,
       greatest(watermark::DATE - 3, backfill_start) AS start_date
FROM pulls LEFT JOIN saved_cursors USING (feed, media_id)
