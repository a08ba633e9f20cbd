-- uses: monthly_rents, fact_listings
SELECT region, date_id, min(date_id) OVER series AS base_date_id,
       100 * avg_asking_price / arg_min(avg_asking_price, date_id) OVER series AS price_index,
       100 * rental_price_index / arg_min(rental_price_index, date_id) OVER series AS rent_index,
       100 * price_index / rent_index AS price_to_rent
FROM fact_listings
JOIN monthly_rents USING (region, date_id)
WHERE avg_asking_price IS NOT NULL
WINDOW series AS (PARTITION BY region)
