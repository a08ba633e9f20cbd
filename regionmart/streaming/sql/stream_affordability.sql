-- uses: winning_updates, one_year_rates, stg_building_consents
SELECT region, date_id, update_id, rental_price_index,
       annual_change_pct AS rental_annual_change_pct,
       one_year_rate AS one_year_special_rate,
       PER_RATE(rental_price_index, one_year_rate) AS affordability_index,
       PRESSURE(annual_change_pct, all_dwellings) AS supply_pressure
FROM winning_updates
LEFT JOIN one_year_rates USING (date_id)
LEFT JOIN stg_building_consents ON consent_year = date_id // 100
