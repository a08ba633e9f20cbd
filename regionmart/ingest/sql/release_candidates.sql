WITH asked AS (
    SELECT folder_id, CAST(unnest(range(2, 10)) AS INTEGER) AS lag_months,
           CAST(max(landed_at) AS DATE) AS run_date
    FROM workbook_files
    GROUP BY folder_id
), targets AS (
    SELECT *, CAST(run_date - to_months(lag_months) AS DATE) AS target_date FROM asked
)
SELECT t.folder_id, lag_months, run_date, target_date,
       lower(strftime(target_date, '%B-%Y')) AS slug,
       strftime(target_date, '%B-%Y') AS title,
       strftime(target_date, '%B %Y') AS label,
       if(month(target_date) = 9, strftime(target_date, 'Sept-%Y'), strftime(target_date, '%b-%Y'))
           AS short_key,
       count(*) FILTER (source = 'building_consents') > 0 AS has_consents,
       count(*) FILTER (source = 'hud_rental_index') > 0 AS has_rental
FROM targets t
LEFT JOIN workbook_files f
    ON f.folder_id = t.folder_id AND DATE_ID(release_month) = DATE_ID(target_date)
GROUP BY t.folder_id, lag_months, run_date, target_date
