-- uses: mart_affordability
SELECT model, column_name, subject, row_date
FROM (
    SELECT 'stg_building_consents' AS model, CAST(consent_year AS VARCHAR) AS subject,
           make_date(consent_year, 1, 1) AS row_date,
           unnest(['consent_year', 'all_dwellings', 'houses']) AS column_name,
           unnest([consent_year IS NULL, all_dwellings IS NULL, houses IS NULL]) AS fails
    FROM stg_building_consents
    UNION ALL
    SELECT 'stg_rental_index', region, period, unnest(['region', 'period', 'rental_price_index']),
           unnest([region IS NULL, period IS NULL, rental_price_index IS NULL])
    FROM stg_rental_index
    UNION ALL
    SELECT 'mart_affordability', region, period, unnest(['region', 'period', 'rental_price_index']),
           unnest([region IS NULL, period IS NULL, rental_price_index IS NULL])
    FROM mart_affordability
    UNION ALL
    SELECT 'stg_mortgage_rates', term, rate_date,
           unnest(['rate_date', 'rate_pct', 'term', 'series']),
           unnest([rate_date IS NULL, rate_pct IS NULL, term IS NULL, series IS NULL])
    FROM stg_mortgage_rates
)
WHERE fails
