-- uses: rental_trends, fact_listings
SELECT region,
       CASE WHEN l.date_id IS NULL THEN 'rental_only'
            WHEN r.date_id IS NULL THEN 'listings_only'
            ELSE 'both' END AS coverage,
       r.date_id AS rental_date_id, rental_price_index, yoy_change_pct,
       l.date_id AS listings_date_id, num_listings, avg_asking_price
FROM (FROM rental_trends QUALIFY date_id = max(date_id) OVER (PARTITION BY region)) r
FULL JOIN (FROM fact_listings QUALIFY date_id = max(date_id) OVER (PARTITION BY region)) l
    USING (region)
WHERE region <> ''
