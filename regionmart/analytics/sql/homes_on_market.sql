-- uses: counted_sightings, relisting_chains
WITH homes AS (
    SELECT *, CAST(seen_at AS DATE) AS seen_on
    FROM counted_sightings JOIN relisting_chains USING (listing_id)
    QUALIFY row_number() OVER (
        PARTITION BY chain_id, date_id ORDER BY seen_at DESC, sighting_id DESC) = 1
)
SELECT date_id, region, count(*) AS homes, count(relisted_from) AS relisted_homes,
       avg(seen_on - listed_on) FILTER (listed_on <= seen_on) AS listing_days,
       avg(seen_on - least(listed_on, first_seen)) FILTER (listed_on <= seen_on) AS home_days
FROM homes
GROUP BY date_id, region
