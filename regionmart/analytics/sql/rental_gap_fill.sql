-- uses: monthly_rents
WITH spine AS (
    SELECT region,
           CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS day
    FROM monthly_rents
    GROUP BY region
)
SELECT s.region, DATE_ID(day) AS date_id,
       a.rental_price_index + (b.rental_price_index - a.rental_price_index)
           * date_diff('month', a.month, day) / greatest(date_diff('month', a.month, b.month), 1)
           AS rental_price_index,
       a.month < day AS is_filled
FROM spine s
ASOF JOIN monthly_rents a ON a.region = s.region AND a.month <= day
ASOF JOIN monthly_rents b ON b.region = s.region AND b.month >= day
