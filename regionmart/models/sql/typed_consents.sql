-- The consents rows that staging keeps, before they are summed.
SELECT try_cast(WHOLE(period) AS INTEGER) AS consent_year,
       WHOLE(houses) AS houses, WHOLE(apartments) AS apartments,
       WHOLE(retirement_units) AS retirement_units, WHOLE(townhouses) AS townhouses,
       WHOLE(all_dwellings) AS all_dwellings, NUMBER(floor_area) AS floor_area,
       NUMBER(value) AS value
FROM raw_building_consents
WHERE consent_year BETWEEN 2001 AND 2099
