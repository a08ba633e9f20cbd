-- uses: sheet_cells
WITH shape AS (
    SELECT file_id, sheet, count(DISTINCT row_idx) AS height, count(DISTINCT col_idx) AS width,
           count(*) AS size
    FROM sheet_cells
    GROUP BY ALL
), openings AS (
    SELECT file_id, sheet, list(opening ORDER BY row_idx)[:3] AS texts
    FROM (SELECT file_id, sheet, row_idx, arg_min(text, col_idx) AS opening
          FROM sheet_cells GROUP BY ALL)
    GROUP BY file_id, sheet
)
SELECT file_id, sheet, stored_rows, coalesce(height, 0) AS filled_rows,
       coalesce(width, 0) AS filled_columns, coalesce(size, 0) AS filled_cells,
       coalesce(texts, []) AS preview
FROM (SELECT file_id, sheet, count(*) AS stored_rows FROM sheet_rows GROUP BY ALL)
LEFT JOIN shape USING (file_id, sheet)
LEFT JOIN openings USING (file_id, sheet)
