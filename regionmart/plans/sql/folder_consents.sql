-- Each folder's ingested consents, summed by year.
-- uses: ingest_building_consents
SELECT folder_id, try_cast(WHOLE(period) AS INTEGER) AS consent_year,
       CAST(sum(WHOLE(all_dwellings)) AS BIGINT) AS all_dwellings,
       CAST(sum(WHOLE(houses)) AS BIGINT) AS houses,
       CAST(sum(WHOLE(apartments)) AS BIGINT) AS apartments,
       CAST(sum(WHOLE(retirement_units)) AS BIGINT) AS retirement_units,
       CAST(sum(WHOLE(townhouses)) AS BIGINT) AS townhouses
FROM ingest_building_consents
WHERE consent_year BETWEEN 2001 AND 2099
GROUP BY ALL
