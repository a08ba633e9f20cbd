-- uses: mart_affordability
WITH contents AS (
    SELECT 'raw_rental_index' AS relation, to_json(r) AS whole_row FROM raw_rental_index r
    UNION ALL SELECT 'raw_mortgage_rates', to_json(r) FROM raw_mortgage_rates r
    UNION ALL SELECT 'raw_building_consents', to_json(r) FROM raw_building_consents r
    UNION ALL SELECT 'stg_rental_index', to_json(r) FROM stg_rental_index r
    UNION ALL SELECT 'stg_mortgage_rates', to_json(r) FROM stg_mortgage_rates r
    UNION ALL SELECT 'stg_building_consents', to_json(r) FROM stg_building_consents r
    UNION ALL SELECT 'mart_affordability', to_json(r) FROM mart_affordability r
)
SELECT relation, layer, if(layer = 'STAGING', 'view', 'table') AS kind,
       count(whole_row) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows, column_count
FROM (
    VALUES ('raw_rental_index', 'RAW', 4), ('raw_mortgage_rates', 'RAW', 4),
           ('raw_building_consents', 'RAW', 8), ('stg_rental_index', 'STAGING', 4),
           ('stg_mortgage_rates', 'STAGING', 5), ('stg_building_consents', 'STAGING', 8),
           ('mart_affordability', 'MARTS', 13)
) relations(relation, layer, column_count)
LEFT JOIN contents USING (relation)
GROUP BY relation, layer, column_count
