-- uses: typed_consents
SELECT consent_year,
       CAST(sum(COLUMNS(* EXCLUDE (consent_year, floor_area, value))) AS BIGINT),
       sum(floor_area) AS floor_area_000sqm, sum(value) AS value_million_nzd
FROM typed_consents
GROUP BY consent_year
