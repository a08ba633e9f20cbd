SELECT *,
       CASE WHEN region IS NULL THEN 'null_region'
            WHEN period IS NULL THEN 'null_period'
            WHEN rental_price_index IS NULL THEN 'null_index'
            WHEN DATE_IN(period) IS NULL THEN 'bad_period'
            WHEN NUMBER(rental_price_index) IS NULL THEN 'bad_index'
            WHEN annual_change IS NOT NULL AND NUMBER(annual_change) IS NULL THEN 'bad_change'
       END AS reason,
       starts_with(reason, 'bad') AS reaches_staging
FROM raw_rental_index
WHERE reason IS NOT NULL
