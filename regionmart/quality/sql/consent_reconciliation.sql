-- uses: ingest_building_consents, folder_consents
WITH first_rows AS (
    SELECT folder_id, try_cast(WHOLE(period) AS INTEGER) AS consent_year,
           count(*) OVER (PARTITION BY folder_id, consent_year) AS summed_rows,
           WHOLE(all_dwellings) AS published,
           coalesce(WHOLE(houses), 0) + coalesce(WHOLE(apartments), 0)
               + coalesce(WHOLE(retirement_units), 0) + coalesce(WHOLE(townhouses), 0) AS by_type
    FROM ingest_building_consents
    QUALIFY row_number() OVER (PARTITION BY folder_id, consent_year ORDER BY row_idx) = 1
)
SELECT folder_id, consent_year, summed_rows, published AS published_dwellings,
       published - by_type AS untyped_dwellings, all_dwellings AS staged_dwellings,
       all_dwellings - published AS overstated_by,
       (published < 40000) != (all_dwellings < 40000) AS crosses_threshold
FROM first_rows JOIN folder_consents USING (folder_id, consent_year)
