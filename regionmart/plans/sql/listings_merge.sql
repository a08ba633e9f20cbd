-- uses: sightings, ingest_listings
WITH held AS (
    SELECT listing_id, week_start, seen_at, region, property_type, asking_price, listed_on,
           false AS is_pull
    FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, week_start ORDER BY seen_at DESC, sighting_id DESC) = 1
), pulled AS (
    SELECT listing_id, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start, fetched_at,
           region,
           property_type, asking_price, listed_on, true
    FROM ingest_listings
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, week_start
        ORDER BY fetched_at DESC, response_id DESC, entry_idx DESC) = 1
)
SELECT * EXCLUDE (is_pull),
       CASE WHEN NOT is_pull THEN 'kept'
            WHEN count(*) OVER (PARTITION BY listing_id, week_start) = 2 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (FROM held UNION ALL FROM pulled)
QUALIFY row_number()
    OVER (PARTITION BY listing_id, week_start ORDER BY seen_at DESC, is_pull DESC) = 1
