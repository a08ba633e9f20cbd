WITH lookup AS (
    SELECT * FROM sheet_rows JOIN workbook_files USING (file_id)
    WHERE source = 'mortgage_rates' AND sheet = 'Series Definitions'
), pairs AS (
    SELECT file_id, body.row_idx,
           body.cells[list_position(header.cells, 'Series Id')] AS raw_code,
           body.cells[list_position(header.cells, 'Series')] AS raw_label
    FROM lookup body
    JOIN lookup header USING (file_id)
    WHERE header.row_idx = 0 AND body.row_idx > 0
)
SELECT file_id, STRIP(raw_code) AS code, arg_max(STRIP(raw_label), row_idx) AS label,
       count(*) AS times_defined
FROM pairs
WHERE raw_code IS NOT NULL AND raw_label IS NOT NULL
GROUP BY file_id, code
