-- uses: folder_consents
WITH by_type AS (
    FROM folder_consents
    UNPIVOT INCLUDE NULLS (
        consents_issued FOR dwelling_type IN (houses, apartments, retirement_units, townhouses))
)
SELECT own.folder_id, own.consent_year, own.dwelling_type, own.consents_issued,
       CASE WHEN own.all_dwellings > 0 THEN 100 * (own.consents_issued / own.all_dwellings) END
           AS share_pct,
       CASE WHEN past.consents_issued > 0
           THEN 100 * (own.consents_issued / past.consents_issued - 1) END
           AS growth_pct
FROM by_type own
LEFT JOIN by_type past
    ON past.folder_id = own.folder_id AND past.dwelling_type = own.dwelling_type
    AND past.consent_year = own.consent_year - 1
