-- uses: stg_rental_index, winning_updates
WITH originals AS (
    SELECT *, DATE_ID(period) AS date_id
    FROM stg_rental_index
    WHERE period IS NOT NULL AND rental_price_index IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region, date_id
        ORDER BY period DESC, rental_price_index DESC, annual_change_pct DESC NULLS LAST) = 1
)
SELECT region, date_id, period, rental_price_index, annual_change_pct, release_month, update_id
FROM (
    FROM winning_updates
    UNION ALL BY NAME
    FROM originals ANTI JOIN winning_updates USING (region, date_id)
)
