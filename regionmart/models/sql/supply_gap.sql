-- uses: fact_listings, stg_building_consents
SELECT date_id, region, num_listings,
       num_listings / sum(num_listings) OVER (PARTITION BY date_id) AS listing_share,
       listing_share * all_dwellings / 12 AS consents_issued,
       consents_issued - num_listings AS supply_gap
FROM fact_listings
LEFT JOIN stg_building_consents ON consent_year = date_id // 100
