-- uses: monthly_rents
SELECT region, own.date_id, own.rental_price_index,
       100 * (own.rental_price_index / max(past.rental_price_index)
           FILTER (past.month = own.month - INTERVAL 12 MONTH) - 1) AS yoy_change_pct,
       100 * (own.rental_price_index / max(past.rental_price_index)
           FILTER (past.month = own.month - INTERVAL 1 MONTH) - 1) AS mom_change_pct,
       avg(past.rental_price_index) FILTER (past.month > own.month - INTERVAL 12 MONTH) AS avg_12m
FROM monthly_rents own
JOIN monthly_rents past USING (region)
WHERE date_diff('month', past.month, own.month) BETWEEN 0 AND 12
GROUP BY region, own.date_id, own.rental_price_index
