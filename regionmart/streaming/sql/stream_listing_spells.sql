-- uses: sightings
WITH gaps AS (
    SELECT *,
           seen_at > lag(seen_at) OVER (PARTITION BY listing_id ORDER BY seen_at, sighting_id)
               + INTERVAL 600 HOUR AS follows_break
    FROM sightings
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_break)
               OVER (PARTITION BY listing_id ORDER BY seen_at, sighting_id)
               AS spell
    FROM gaps
)
SELECT listing_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
       first(asking_price ORDER BY seen_at, sighting_id) FILTER (asking_price > 0) AS first_price,
       last(asking_price ORDER BY seen_at, sighting_id) FILTER (asking_price > 0) AS last_price
FROM numbered
GROUP BY listing_id, spell
