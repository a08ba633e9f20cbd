-- uses: stg_rental_index, benchmark_readings, stg_building_consents
SELECT region, period, CAST(year(period) AS INTEGER) AS year,
       CAST(month(period) AS INTEGER) AS month,
       rental_price_index, annual_change_pct AS rental_annual_change_pct,
       rate_pct AS one_year_special_rate,
       PER_RATE(rental_price_index, rate_pct) AS affordability_index,
       all_dwellings AS annual_consents_all_dwellings,
       COLUMNS('^(houses|apartments|townhouses)$') AS 'annual_consents_\1',
       PRESSURE(annual_change_pct, all_dwellings) AS supply_pressure
FROM stg_rental_index
LEFT JOIN benchmark_readings ON rate_month = DATE_ID(period)
LEFT JOIN stg_building_consents ON consent_year = year(period)
