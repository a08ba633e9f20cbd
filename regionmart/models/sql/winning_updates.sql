-- The update that holds for each region and month.
-- uses: usable_updates
FROM usable_updates
QUALIFY row_number() OVER (
    PARTITION BY region, date_id ORDER BY release_month DESC, landed_at DESC, update_id DESC) = 1
