-- uses: not_null_failures
WITH required AS (
    SELECT model, unnest(names) AS column_name
    FROM (
        VALUES ('stg_building_consents', ['consent_year', 'all_dwellings', 'houses']),
               ('stg_rental_index', ['region', 'period', 'rental_price_index']),
               ('stg_mortgage_rates', ['rate_date', 'rate_pct', 'term', 'series']),
               ('mart_affordability', ['region', 'period', 'rental_price_index'])
    ) tested(model, names)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, column_name, 'not_null' AS test_name, count(found.model) AS failures
    FROM required
    LEFT JOIN not_null_failures found USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stg_building_consents', 'consent_year', 'unique', count(*)
    FROM (SELECT consent_year FROM stg_building_consents GROUP BY consent_year HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_mortgage_rates', 'term', 'accepted_values', count(DISTINCT term)
    FROM stg_mortgage_rates ANTI JOIN standard_terms USING (term)
    UNION ALL
    SELECT 'stg_mortgage_rates', 'series', 'accepted_values', count(DISTINCT series)
    FROM stg_mortgage_rates ANTI JOIN known_series USING (series)
    UNION ALL
    SELECT 'mart_affordability', 'supply_pressure', 'accepted_values',
           count(DISTINCT supply_pressure)
    FROM mart_affordability
    WHERE supply_pressure NOT IN ('High Pressure', 'Moderate Pressure', 'Low Pressure')
)
