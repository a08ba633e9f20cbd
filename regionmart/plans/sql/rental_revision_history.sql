-- uses: usable_updates
WITH states AS (
    SELECT region, date_id, moment.landed_at AS valid_from, u.rental_price_index, u.release_month
    FROM usable_updates moment
    JOIN usable_updates u USING (region, date_id)
    WHERE u.landed_at <= moment.landed_at
    QUALIFY row_number() OVER (
        PARTITION BY region, date_id, moment.landed_at
        ORDER BY u.release_month DESC, u.landed_at DESC, u.update_id DESC) = 1
), changes AS (
    FROM states
    QUALIFY rental_price_index IS DISTINCT FROM
        lag(rental_price_index) OVER (PARTITION BY region, date_id ORDER BY valid_from)
)
SELECT region, date_id, CAST(row_number() OVER history AS INTEGER) AS version, rental_price_index,
       release_month, valid_from, lead(valid_from) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY region, date_id ORDER BY valid_from)
