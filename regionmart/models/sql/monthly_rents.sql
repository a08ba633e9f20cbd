-- Each region's mean index per month.
-- uses: stg_rental_index
SELECT region, CAST(date_trunc('month', period) AS DATE) AS month, DATE_ID(period) AS date_id,
       avg(rental_price_index) AS rental_price_index
FROM stg_rental_index
WHERE period IS NOT NULL AND rental_price_index > 0
GROUP BY ALL
