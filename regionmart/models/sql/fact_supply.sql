-- uses: stg_building_consents
SELECT consent_year * 100 + 1 AS date_id,
       unnest(['houses', 'apartments', 'retirement_units', 'townhouses', 'all_dwellings'])
           AS dwelling_type,
       unnest([houses, apartments, retirement_units, townhouses, all_dwellings]) AS consents_issued,
       unnest([NULL, NULL, NULL, NULL, floor_area_000sqm]) AS floor_area,
       unnest([NULL, NULL, NULL, NULL, value_million_nzd]) AS value
FROM stg_building_consents
