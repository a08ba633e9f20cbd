-- uses: supply_gap, one_year_rates
SELECT date_id, region, avg_asking_price, one_year_rate, consents_issued,
       PER_RATE(avg_asking_price, one_year_rate) AS affordability_index, gaps.supply_gap
FROM fact_listings
JOIN supply_gap gaps USING (date_id, region)
LEFT JOIN one_year_rates USING (date_id)
