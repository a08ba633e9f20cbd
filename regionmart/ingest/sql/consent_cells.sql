-- The cells of the consents sheets, with the period column and each header's normalised name.
-- uses: sheet_cells
WITH cells AS (
    SELECT *, min(col_idx) FILTER (row_idx > 6) OVER (PARTITION BY file_id) AS period_col
    FROM sheet_cells
    WHERE source = 'building_consents' AND sheet = 'Table 1'
)
SELECT *,
       CASE WHEN row_idx = 6 AND col_idx IS DISTINCT FROM period_col
            THEN regexp_replace(lower(STRIP(text)), '[\pZ\t-\r\x85]+', '_', 'g') END AS header
FROM cells
