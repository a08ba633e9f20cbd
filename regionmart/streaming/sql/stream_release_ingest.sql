-- uses: rental_sheet_melt
SELECT folder_id, file_id, release_month, count(*) AS row_count, count(DISTINCT region) AS regions,
       max(period) AS last_period
FROM workbook_files
JOIN rental_sheet_melt USING (file_id)
WHERE release_month IS NOT NULL
GROUP BY folder_id, file_id, release_month, landed_at
QUALIFY row_number() OVER (
    PARTITION BY folder_id ORDER BY release_month DESC, landed_at DESC, file_id DESC) = 1
