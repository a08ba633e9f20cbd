-- uses: rental_trends, stg_building_consents
WITH banded AS (
    SELECT region, date_id, date_id // 100 * 12 + date_id % 100 AS step, yoy_change_pct,
           round(yoy_change_pct, 6) AS change, PRESSURE(change, all_dwellings) AS band
    FROM rental_trends
    LEFT JOIN stg_building_consents ON consent_year = date_id // 100
    WHERE yoy_change_pct IS NOT NULL
), spells AS (
    SELECT region, min(date_id) AS start_date_id, max(date_id) AS end_date_id,
           CAST(count(*) AS INTEGER) AS months, band AS supply_pressure,
           max(yoy_change_pct) AS peak_change_pct, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY region, band ORDER BY step) AS run
          FROM banded)
    GROUP BY region, band, run
)
SELECT spells.* EXCLUDE (last_step), band AS next_pressure
FROM spells
LEFT JOIN banded ON banded.region = spells.region AND step = last_step + 1
