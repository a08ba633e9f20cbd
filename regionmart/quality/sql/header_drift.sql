-- uses: consent_cells
WITH files AS (
    SELECT file_id, file_id IN (SELECT file_id FROM sheet_rows WHERE sheet = 'Table 1') AS has_sheet
    FROM workbook_files
    WHERE source = 'building_consents'
), expected AS (
    SELECT file_id, true AS is_expected,
           unnest(['houses', 'apartments', 'retirement_village_units',
           'townhouses,_flats,_and_units',
                   'all_dwellings', 'floor_area(2)(3)', 'value']) AS header
    FROM files
    WHERE has_sheet
), found AS (
    SELECT file_id, header, count(*) AS times
    FROM consent_cells WHERE header IS NOT NULL GROUP BY ALL
)
SELECT file_id, header,
       CASE WHEN is_expected IS NULL THEN 'unexpected'
            WHEN times IS NULL THEN 'missing'
            WHEN times > 1 THEN 'repeated' END AS finding,
       CAST(coalesce(times, 0) AS INTEGER) AS occurrences
FROM expected
FULL JOIN found USING (file_id, header)
WHERE finding IS NOT NULL
UNION ALL
SELECT file_id, 'Table 1', 'missing_sheet', 0 FROM files WHERE NOT has_sheet
