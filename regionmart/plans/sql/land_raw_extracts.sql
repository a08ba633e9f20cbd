WITH winners AS (
    SELECT folder_id, source, CAST(landed_at AS DATE) AS load_date,
           last(file_id ORDER BY landed_at, file_id) AS file_id
    FROM workbook_files
    WHERE source IN ('building_consents', 'hud_rental_index')
    GROUP BY folder_id, source, load_date
)
SELECT folder_id, source, load_date, source || strftime(load_date, '_%Y%m%d') AS extract_name,
       file_id,
       count(DISTINCT sheet) AS sheet_count, count(row_idx) AS row_count,
       CAST(coalesce(sum(list_count(cells)), 0) AS BIGINT) AS cell_count
FROM winners
LEFT JOIN sheet_rows USING (file_id)
GROUP BY folder_id, source, load_date, file_id
