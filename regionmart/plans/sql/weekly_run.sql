-- uses: ingest_listings, one_year_rates, stg_building_consents
WITH seen AS (
    SELECT listing_id, seen_at, region, asking_price, listed_on, false AS is_pull,
           sighting_id AS id, 0 AS entry_idx
    FROM listing_snapshots
    UNION ALL
    SELECT listing_id, fetched_at, region, asking_price, listed_on, true, response_id, entry_idx
    FROM ingest_listings
), counted AS (
    SELECT DATE_ID(seen_at) AS date_id, STANDARD(seen.region) AS region, asking_price,
           CAST(seen_at AS DATE) - listed_on AS days
    FROM seen
    WHERE trim(seen.region, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date_id
        ORDER BY seen_at DESC, is_pull DESC, id DESC, entry_idx DESC) = 1
), facts AS (
    SELECT date_id, region, count(*) AS num_listings,
           avg(days) FILTER (days >= 0) AS days_on_market,
           avg(asking_price) FILTER (asking_price > 0) AS avg_asking_price,
           count(*) / sum(count(*)) OVER (PARTITION BY date_id) AS listing_share
    FROM counted
    GROUP BY date_id, region
)
SELECT date_id, region, num_listings, days_on_market, avg_asking_price, one_year_rate,
       listing_share * all_dwellings / 12 AS consents_issued,
       PER_RATE(avg_asking_price, one_year_rate) AS affordability_index,
       consents_issued - num_listings AS supply_gap
FROM facts
LEFT JOIN one_year_rates USING (date_id)
LEFT JOIN stg_building_consents ON consent_year = date_id // 100
