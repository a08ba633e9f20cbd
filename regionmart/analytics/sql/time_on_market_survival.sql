-- uses: sightings
WITH listings AS (
    SELECT last(coalesce(property_type, 'unknown') ORDER BY seen_at, sighting_id) AS property_type,
           CAST((max(week_start) - min(week_start)) // 7 + 1 AS INTEGER) AS weeks,
           max(week_start) >= (SELECT max(week_start) - 14 FROM sightings) AS is_open
    FROM sightings
    GROUP BY listing_id
), durations AS (
    SELECT property_type, weeks,
           CAST(sum(count(*))
               OVER (PARTITION BY property_type ORDER BY weeks DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (NOT is_open) AS ended, count(*) FILTER (is_open) AS still_open
    FROM listings
    GROUP BY property_type, weeks
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY property_type ORDER BY weeks) AS survival
FROM durations
