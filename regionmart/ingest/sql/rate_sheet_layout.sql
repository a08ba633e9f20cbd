-- uses: sheet_cells
WITH chosen AS (
    SELECT file_id, first(sheet ORDER BY sheet <> 'Data', sheet_pos, sheet) AS sheet
    FROM sheet_rows
    JOIN workbook_files USING (file_id)
    WHERE source = 'mortgage_rates'
    GROUP BY file_id
), cells AS (
    SELECT file_id, sheet, row_idx,
           min(row_idx) FILTER (lower(STRIP(text)) = 'date') OVER (PARTITION BY file_id) AS found
    FROM chosen
    LEFT JOIN sheet_cells USING (file_id, sheet)
)
SELECT file_id, sheet, coalesce(found, 4) AS header_row, found IS NOT NULL AS header_found,
       count(DISTINCT row_idx) FILTER (row_idx > coalesce(found, 4)) AS body_rows
FROM cells
GROUP BY file_id, sheet, found
