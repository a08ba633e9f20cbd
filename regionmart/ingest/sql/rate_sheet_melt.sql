-- uses: rate_sheet_layout, series_definitions
WITH cells AS (
    SELECT *, min(col_idx) FILTER (row_idx > header_row) OVER (PARTITION BY file_id) AS date_col
    FROM sheet_cells
    JOIN rate_sheet_layout USING (file_id, sheet)
), dates AS (
    SELECT file_id, row_idx, DATE_IN(text) AS date
    FROM cells
    WHERE row_idx > header_row AND col_idx = date_col
), headers AS (
    SELECT file_id, col_idx, text AS code FROM cells WHERE row_idx = header_row
)
SELECT file_id, row_idx, col_idx, date,
       coalesce(label, code, 'Unnamed: ' || col_idx) AS term, text AS rate_pct
FROM cells
JOIN dates USING (file_id, row_idx)
LEFT JOIN headers USING (file_id, col_idx)
LEFT JOIN series_definitions USING (file_id, code)
WHERE date IS NOT NULL AND col_idx <> date_col
