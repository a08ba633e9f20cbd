-- uses: monthly_rents
WITH ratios AS (
    SELECT own.month, own.rental_price_index / past.rental_price_index AS ratio
    FROM monthly_rents own
    JOIN monthly_rents past
        ON past.region = own.region AND past.month = own.month - INTERVAL 1 MONTH
), links AS (
    SELECT DATE_ID(day) AS date_id, count(ratio) AS matched_regions,
           coalesce(geomean(ratio), 1) AS link
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS day
          FROM monthly_rents)
    LEFT JOIN ratios ON ratios.month = day
    GROUP BY day
)
SELECT *, 1000 * product(link) OVER (ORDER BY date_id) AS national_index FROM links
