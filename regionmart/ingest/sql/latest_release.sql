WITH best AS (
    SELECT folder_id, source, file_id, CAST(date_trunc('month', release_month) AS DATE) AS month,
           CAST(date_diff('month', month, DATE '2026-01-01') AS INTEGER) AS lag_months
    FROM workbook_files
    WHERE lag_months BETWEEN 2 AND 9
    QUALIFY row_number() OVER (
        PARTITION BY folder_id, source ORDER BY month DESC, landed_at DESC, file_id DESC) = 1
)
SELECT folder_id, source, file_id, month AS release_month, lag_months,
       strftime(month, '%B %Y') AS release_label, coalesce(lag_months - 1, 8) AS attempts
FROM (
    SELECT DISTINCT folder_id, unnest(['building_consents', 'hud_rental_index']) AS source
    FROM workbook_files
)
LEFT JOIN best USING (folder_id, source)
