-- uses: rental_sheet_melt
WITH releases AS (
    SELECT folder_id, CAST(date_trunc('month', release_month) AS DATE) AS month,
           last(file_id ORDER BY landed_at, file_id) AS file_id
    FROM workbook_files
    WHERE source = 'hud_rental_index' AND release_month IS NOT NULL
    GROUP BY folder_id, month
), readings AS (
    SELECT folder_id, month, STANDARD(region) AS region, DATE_ID(period) AS date_id,
           round(avg(rental_price_index), 6) AS reading
    FROM releases
    JOIN rental_sheet_melt USING (file_id)
    GROUP BY ALL
), pairs AS (
    SELECT folder_id, month AS release_month,
           lag(month) OVER (PARTITION BY folder_id ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT folder_id, month FROM readings)
    QUALIFY previous_month IS NOT NULL
)
SELECT folder_id, release_month, region, date_id, previous_month,
       CASE WHEN earlier.reading IS NULL THEN 'added'
            WHEN later.reading IS NULL THEN 'dropped'
            ELSE 'revised' END AS change_kind,
       earlier.reading AS old_index, later.reading AS new_index
FROM (FROM pairs JOIN readings USING (folder_id) WHERE month = previous_month) earlier
FULL JOIN (FROM pairs JOIN readings USING (folder_id) WHERE month = release_month) later
    USING (folder_id, release_month, previous_month, region, date_id)
WHERE old_index IS DISTINCT FROM new_index
