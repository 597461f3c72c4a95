-- Visitor-days per media in ten bins of depth, the outer bins being open-ended.
-- uses: visitor_day_engagement, dim_media
WITH bins AS (SELECT media_id, unnest(range(10))::INT AS bucket FROM dim_media)
SELECT b.media_id, bucket, (10 * bucket) || '-' || (10 * bucket + 10) AS label,
       count(max_watched_percent) AS visitor_days
FROM bins b LEFT JOIN visitor_day_engagement v
  ON v.media_id = b.media_id
 AND (bucket = 0 OR max_watched_percent > 10 * bucket)
 AND (bucket = 9 OR max_watched_percent <= 10 * bucket + 10)
GROUP BY ALL
