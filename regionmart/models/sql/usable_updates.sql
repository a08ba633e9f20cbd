-- The different rent updates that give a reading.
SELECT *, DATE_ID(period) AS date_id
FROM (
    SELECT DISTINCT STANDARD(region) AS region, DATE_IN(period) AS period,
           NUMBER(rental_price_index) AS rental_price_index,
           NUMBER(annual_change) AS annual_change_pct,
           release_month, landed_at, update_id
    FROM rental_updates
)
WHERE COLUMNS(['region', 'period', 'rental_price_index']) IS NOT NULL
