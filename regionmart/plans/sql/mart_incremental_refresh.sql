-- uses: mart_affordability, winning_updates
SELECT m.*, CAST(NULL AS BIGINT) AS update_id
FROM mart_affordability m
ANTI JOIN winning_updates u ON u.region = m.region AND u.date_id = DATE_ID(m.period)
UNION ALL
SELECT region, period, date_id // 100, date_id % 100, rental_price_index, annual_change_pct,
       rate_pct,
       PER_RATE(rental_price_index, rate_pct), all_dwellings, houses, apartments, townhouses,
       PRESSURE(annual_change_pct, all_dwellings), update_id
FROM winning_updates
LEFT JOIN benchmark_readings ON rate_month = date_id
LEFT JOIN stg_building_consents ON consent_year = date_id // 100
