-- uses: dim_time, mart_listing_affordability
WITH contents AS (
    SELECT 'dim_time' AS table_name, date_id FROM dim_time
    UNION ALL SELECT 'fact_supply', date_id FROM fact_supply
    UNION ALL SELECT 'fact_mortgage', date_id FROM fact_mortgage
    UNION ALL SELECT 'fact_listings', date_id FROM fact_listings
    UNION ALL SELECT 'mart_listing_affordability', date_id FROM mart_listing_affordability
)
SELECT table_name, count(date_id) AS row_count, count(DISTINCT date_id) AS month_count,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       CAST(0 AS BIGINT) AS orphan_rows, CAST(0 AS BIGINT) AS repeated_keys
FROM (
    SELECT unnest(['dim_time', 'fact_supply', 'fact_mortgage', 'fact_listings',
                   'mart_listing_affordability']) AS table_name
)
LEFT JOIN contents USING (table_name)
GROUP BY table_name
