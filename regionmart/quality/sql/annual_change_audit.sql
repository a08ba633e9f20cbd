-- uses: rental_trends, stg_building_consents
WITH stated AS (
    SELECT region, DATE_ID(period) AS date_id, max(annual_change_pct) AS published
    FROM stg_rental_index
    WHERE rental_price_index > 0
    GROUP BY ALL
),
compared AS (
    SELECT region, date_id, published, round(yoy_change_pct, 6) AS own, all_dwellings
    FROM rental_trends
    JOIN stated USING (region, date_id)
    LEFT JOIN stg_building_consents ON consent_year = date_id // 100
    WHERE published IS NOT NULL AND own IS NOT NULL
)
SELECT region, count(*) AS months_compared,
       count(*) FILTER (PRESSURE(published, all_dwellings) != PRESSURE(own, all_dwellings))
           AS months_misbanded,
       avg(abs(published - own)) AS mean_gap_pct, max(date_id) AS last_date_id,
       arg_max(published - own, date_id) AS last_gap_pct
FROM compared
GROUP BY region
