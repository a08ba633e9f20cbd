-- uses: located_sightings
SELECT week_start, region, count(*) AS sightings, count(DISTINCT listing_id) AS active_listings,
       min(asking_price) FILTER (asking_price > 0) AS min_price,
       max(asking_price) FILTER (asking_price > 0) AS max_price,
       count(*) FILTER (received_at > seen_at + INTERVAL 168 HOUR) AS late_sightings
FROM located_sightings
GROUP BY week_start, region
