-- uses: sheet_cells
WITH cells AS (
    SELECT *, min(col_idx) FILTER (row_idx > 9) OVER (PARTITION BY file_id) AS region_col
    FROM sheet_cells
    WHERE source = 'hud_rental_index' AND sheet = 'HUD RPI'
), headers AS (
    SELECT file_id, col_idx, STRIP(text) AS header
    FROM cells
    WHERE row_idx = 9 AND col_idx <> region_col
), regions AS (
    SELECT file_id, row_idx, text AS region FROM cells WHERE row_idx > 9 AND col_idx = region_col
), changes AS (
    SELECT file_id, row_idx, text AS annual_change
    FROM cells
    JOIN (
        SELECT file_id, min(col_idx) AS col_idx
        FROM headers
        WHERE header = 'Annual Change'
        GROUP BY file_id
    ) USING (file_id, col_idx)
)
SELECT file_id, row_idx, col_idx, region, annual_change,
       DATE_IN(header) AS period, NUMBER(text) AS rental_price_index
FROM cells
JOIN headers USING (file_id, col_idx)
JOIN regions USING (file_id, row_idx)
LEFT JOIN changes USING (file_id, row_idx)
WHERE NOT starts_with(region, 'NaN') AND period IS NOT NULL AND rental_price_index IS NOT NULL
