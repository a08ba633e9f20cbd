-- uses: rate_sheet_melt
WITH files AS (
    SELECT *, file_id IN (SELECT file_id FROM sheet_rows) AS is_read
    FROM workbook_files
    LEFT JOIN (SELECT file_id, max(date) AS last_date FROM rate_sheet_melt GROUP BY ALL)
        USING (file_id)
), wanted AS (
    SELECT DISTINCT folder_id,
           unnest(['building_consents', 'hud_rental_index', 'mortgage_rates']) AS source
    FROM workbook_files
), newest AS (
    SELECT folder_id, source, count(file_id) AS file_count,
           count(*) FILTER (NOT is_read) AS unread_files,
           CAST(date_trunc('month', max(if(source = 'mortgage_rates', last_date, release_month))
               FILTER (is_read)) AS DATE) AS newest_month
    FROM wanted
    LEFT JOIN files USING (folder_id, source)
    GROUP BY folder_id, source
)
SELECT *, CAST(date_diff('month', newest_month, DATE '2026-01-01') AS INTEGER) AS lag_months,
       CASE WHEN lag_months > 9 THEN 'stale'
            WHEN lag_months > 4 THEN 'late'
            WHEN lag_months <= 4 THEN 'fresh'
            ELSE 'missing' END AS status
FROM newest
