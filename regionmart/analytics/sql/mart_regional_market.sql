-- uses: counted_sightings, region_name_matching, rental_trends, one_year_rates
-- uses: stg_building_consents
WITH offers AS (
    SELECT if(match_kind = 'near', rental_region, region) AS region, date_id,
           count(*) AS num_listings,
           avg(asking_price) FILTER (asking_price > 0) AS avg_asking_price,
           avg(CAST(seen_at AS DATE) - listed_on) FILTER (listed_on <= CAST(seen_at AS DATE))
               AS days_on_market
    FROM counted_sightings JOIN region_name_matching USING (region)
    GROUP BY 1, 2
), joined AS (
    SELECT *, round(yoy_change_pct, 6) AS change,
           num_listings / sum(num_listings) OVER (PARTITION BY date_id) AS share
    FROM offers FULL JOIN (FROM rental_trends WHERE region != '') USING (region, date_id)
)
SELECT region, date_id, rental_price_index, yoy_change_pct AS rent_change_pct, num_listings,
       avg_asking_price, days_on_market, one_year_rate,
       PER_RATE(rental_price_index, one_year_rate) AS rent_affordability,
       PER_RATE(avg_asking_price, one_year_rate) AS price_affordability,
       share * all_dwellings / 12 - num_listings AS supply_gap,
       if(change IS NULL, NULL, PRESSURE(change, all_dwellings)) AS supply_pressure
FROM joined
LEFT JOIN one_year_rates USING (date_id)
LEFT JOIN stg_building_consents ON consent_year = date_id // 100
