-- Every non-null cell of the landed sheets.
SELECT *
FROM (
    SELECT file_id, sheet, row_idx,
           CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS col_idx, unnest(cells) AS text
    FROM sheet_rows
)
LEFT JOIN (SELECT file_id, source FROM workbook_files) USING (file_id)
WHERE text IS NOT NULL
