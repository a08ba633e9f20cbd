-- uses: ingest_building_consents, ingest_rental_index, ingest_mortgage_rates
WITH choices AS (
    SELECT folder_id, upper(source) AS table_name, file_id IS NOT NULL AS is_loaded
    FROM latest_release
    UNION ALL
    SELECT folder_id, 'MORTGAGE_RATES', count(file_id) > 0 FROM rate_file_choice GROUP BY folder_id
), sizes AS (
    SELECT folder_id, 'BUILDING_CONSENTS' AS table_name, count(*) AS size
    FROM ingest_building_consents
    GROUP BY folder_id
    UNION ALL
    SELECT folder_id, 'HUD_RENTAL_INDEX', count(*) FROM ingest_rental_index GROUP BY folder_id
    UNION ALL
    SELECT folder_id, 'MORTGAGE_RATES', count(*) FROM ingest_mortgage_rates GROUP BY folder_id
)
SELECT folder_id, table_name, if(is_loaded, 'loaded', 'skipped') AS status,
       coalesce(size, 0) AS row_count,
       CAST(count(*) FILTER (is_loaded) OVER (PARTITION BY folder_id) AS INTEGER) AS tables_loaded
FROM choices
LEFT JOIN sizes USING (folder_id, table_name)
