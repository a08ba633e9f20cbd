-- uses: monthly_rents, one_year_rates
WITH ranked AS (
    SELECT date_id, region, rental_price_index / one_year_rate AS affordability_index,
           row_number()
               OVER (PARTITION BY date_id ORDER BY round(rental_price_index, 6) DESC, region)
               AS place,
           count(*) OVER (PARTITION BY date_id) AS regions_ranked
    FROM monthly_rents
    JOIN one_year_rates USING (date_id)
    WHERE one_year_rate > 0
)
SELECT own.date_id, CAST(own.place AS INTEGER) AS place, own.region, own.affordability_index,
       own.regions_ranked, past.place AS place_year_before
FROM ranked own
LEFT JOIN ranked past ON past.region = own.region AND past.date_id = own.date_id - 100
WHERE own.place <= 10
