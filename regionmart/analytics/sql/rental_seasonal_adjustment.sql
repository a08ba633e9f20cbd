-- uses: monthly_rents
WITH trends AS (
    SELECT region, own.date_id, own.date_id % 100 AS season, own.rental_price_index AS reading,
           CASE WHEN count(*) = 13 THEN sum(near.rental_price_index
               / if(abs(date_diff('month', own.month, near.month)) = 6, 24, 12)) END AS trend
    FROM monthly_rents own
    JOIN monthly_rents near USING (region)
    WHERE abs(date_diff('month', own.month, near.month)) <= 6
    GROUP BY region, own.date_id, own.rental_price_index
), seasons AS (
    SELECT region, season, median(reading / trend) AS raw_factor FROM trends GROUP BY region, season
), means AS (
    SELECT region, avg(raw_factor) AS mean_factor
    FROM seasons
    GROUP BY region
    HAVING count(raw_factor) = 12
)
SELECT region, date_id, trend, raw_factor / mean_factor AS seasonal_factor,
       reading / seasonal_factor AS adjusted_index
FROM trends
JOIN seasons USING (region, season)
LEFT JOIN means USING (region)
