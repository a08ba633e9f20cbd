-- uses: fact_supply, fact_mortgage, fact_listings
WITH used AS (
    SELECT make_date(date_id // 100, date_id % 100, 1) AS day
    FROM (
        SELECT date_id FROM fact_supply
        UNION SELECT date_id FROM fact_mortgage
        UNION SELECT date_id FROM fact_listings
    )
)
SELECT DATE_ID(day) AS date_id, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, CAST(quarter(day) AS INTEGER) AS quarter
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)) AS day FROM used)
