-- uses: stg_rental_index, stg_mortgage_rates, typed_consents
SELECT dataset, subject, date_id, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT 'rental' AS dataset, region AS subject, DATE_ID(period) AS date_id,
           rental_price_index AS value
    FROM stg_rental_index
    UNION ALL
    SELECT 'rates', series || '/' || term, DATE_ID(rate_date), rate_pct FROM stg_mortgage_rates
    UNION ALL
    SELECT 'consents', 'national', consent_year * 100 + 1, all_dwellings FROM typed_consents
)
WHERE subject IS NOT NULL AND date_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
