-- uses: mart_affordability
WITH rents AS (
    SELECT coalesce(DATE_ID(period), 0) AS date_id, count(*) AS rental_rows,
           count(DISTINCT region) AS regions
    FROM stg_rental_index
    GROUP BY ALL
), mart AS (
    SELECT coalesce(DATE_ID(period), 0) AS date_id, count(*) AS mart_rows,
           count(affordability_index) AS indexed_rows
    FROM mart_affordability
    GROUP BY ALL
)
SELECT date_id, rental_rows, regions,
       (SELECT count(*) FROM benchmark_readings WHERE rate_month = date_id) AS rate_rows,
       EXISTS (FROM stg_building_consents WHERE consent_year = date_id // 100) AS has_consents,
       mart_rows, indexed_rows
FROM rents
JOIN mart USING (date_id)
