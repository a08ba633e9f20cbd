-- Every filled body row of the consents sheets, in the raw table's columns.
-- uses: consent_cells
SELECT file_id, row_idx,
       max(text) FILTER (col_idx = period_col) AS period,
       max(text) FILTER (col_idx = period_col + 1) AS beside_period,
       max(text) FILTER (title = 'houses') AS houses,
       max(text) FILTER (title = 'apartments') AS apartments,
       max(text) FILTER (title = 'retirement_village_units') AS retirement_units,
       max(text) FILTER (title = 'townhouses,_flats,_and_units') AS townhouses,
       max(text) FILTER (title = 'all_dwellings') AS all_dwellings,
       max(text) FILTER (title = 'floor_area(2)(3)') AS floor_area,
       max(text) FILTER (title = 'value') AS value
FROM consent_cells
LEFT JOIN (
    SELECT file_id, header AS title, min(col_idx) AS col_idx
    FROM consent_cells
    WHERE header IS NOT NULL
    GROUP BY file_id, header
) USING (file_id, col_idx)
WHERE row_idx > 6
GROUP BY file_id, row_idx
