WITH wanted AS (
    SELECT DISTINCT folder_id, unnest(['hb21', 'hb20', 'hb30']) AS stem,
           unnest(['mortgage_special_rates', 'mortgage_standard_rates', 'mortgage_weighted_avg'])
               AS series
    FROM workbook_files
)
SELECT w.folder_id, series,
       CASE WHEN file_name IS NULL THEN 'missing'
            WHEN file_name = stem || '-monthly.xlsx' THEN 'exact'
            ELSE 'similar' END AS match_kind,
       file_id, file_name
FROM wanted w
LEFT JOIN workbook_files f
    ON f.folder_id = w.folder_id AND source = 'mortgage_rates'
    AND contains(file_name, stem) AND ends_with(file_name, '.xlsx')
QUALIFY row_number() OVER (
    PARTITION BY w.folder_id, series
    ORDER BY match_kind, file_name, landed_at DESC, file_id DESC) = 1
