WITH judged AS (
    SELECT release_month, CAST(landed_at AS DATE) AS landing_date, update_id,
           CASE WHEN region || period || rental_price_index IS NULL THEN 'missing'
                WHEN DATE_IN(period) IS NULL THEN 'period'
                WHEN NUMBER(rental_price_index) IS NULL THEN 'index'
                ELSE 'usable' END AS verdict
    FROM rental_updates
)
SELECT release_month, landing_date, count(*) AS delivered_rows,
       count(DISTINCT update_id) AS unique_rows,
       count(DISTINCT update_id) FILTER (verdict = 'missing') AS missing_value,
       count(DISTINCT update_id) FILTER (verdict = 'period') AS bad_period,
       count(DISTINCT update_id) FILTER (verdict = 'index') AS bad_index,
       count(DISTINCT update_id) FILTER (verdict = 'usable') AS usable_rows
FROM judged
GROUP BY release_month, landing_date
