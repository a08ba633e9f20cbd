-- uses: ingest_rental_index, folder_rates, folder_consents
WITH rents AS (
    SELECT *, DATE_ID(period) AS date_id, CAST(year(period) AS INTEGER) AS consent_year,
           NUMBER(annual_change) AS change
    FROM ingest_rental_index
)
SELECT folder_id, STANDARD(region) AS region, period, consent_year AS year,
       date_id % 100 AS month, rental_price_index, change AS rental_annual_change_pct,
       rate AS one_year_special_rate, PER_RATE(rental_price_index, rate) AS affordability_index,
       COLUMNS('^(all_dwellings|houses|apartments|townhouses)$') AS 'annual_consents_\1',
       PRESSURE(change, all_dwellings) AS supply_pressure
FROM rents
LEFT JOIN (FROM folder_rates WHERE (term, series) = ('1 year', 'mortgage_special_rates'))
    USING (folder_id, date_id)
LEFT JOIN folder_consents USING (folder_id, consent_year)
