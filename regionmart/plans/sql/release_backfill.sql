-- uses: rental_sheet_melt
WITH chosen AS (
    SELECT folder_id, run_date,
           last(file_id ORDER BY DATE_ID(release_month), landed_at, file_id) AS file_id
    FROM workbook_files
    JOIN (SELECT CAST(DATE '2025-06-15' + to_months(range) AS DATE) AS run_date FROM range(8))
        ON CAST(landed_at AS DATE) <= run_date
    WHERE source = 'hud_rental_index'
        AND date_diff('month', release_month, run_date) BETWEEN 2 AND 9
    GROUP BY folder_id, run_date
)
SELECT own.folder_id, own.run_date, own.file_id, count(period) AS row_count,
       max(period) AS last_period,
       own.file_id IS DISTINCT FROM past.file_id AS is_new
FROM chosen own
LEFT JOIN chosen past
    ON past.folder_id = own.folder_id AND past.run_date = own.run_date - INTERVAL 1 MONTH
LEFT JOIN rental_sheet_melt melted ON melted.file_id = own.file_id
GROUP BY ALL
