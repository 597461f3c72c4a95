-- At each quarter of a video: the latest curve over its opening value, and the share of plays that got that far.
-- uses: plays
WITH marks AS (
    SELECT media_id, engagement_data AS curve, unnest([25, 50, 75, 100]) AS position_pct
    FROM raw_engagement
    WHERE ingest_date = (SELECT max(ingest_date) FROM raw_engagement) AND engagement_data[1] > 0
), reported AS (
    SELECT media_id, position_pct, curve[position_pct * (len(curve) - 1) // 100 + 1] / curve[1] AS reported_share
    FROM marks
)
SELECT media_id, position_pct, count(*) AS plays, reported_share,
       avg((percent_viewed >= position_pct / 100)::INT) AS event_share, event_share - reported_share AS gap
FROM reported JOIN plays USING (media_id)
WHERE percent_viewed IS NOT NULL
GROUP BY media_id, position_pct, reported_share
