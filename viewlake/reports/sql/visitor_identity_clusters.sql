-- By transitive closure: the least key that each key reaches through shared addresses.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT visitor_key,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS address
    FROM (SELECT visitor_key, email FROM raw_events UNION ALL SELECT visitor_key, visitor_identity.email
        FROM raw_visitors)
    WHERE visitor_key <> ''
), reached(visitor_id, other) AS (
    SELECT visitor_key, visitor_key FROM sightings
    UNION
    SELECT visitor_id, b.visitor_key
    FROM reached JOIN sightings a ON a.visitor_key = other JOIN sightings b ON a.address = b.address
)
SELECT visitor_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY visitor_id
