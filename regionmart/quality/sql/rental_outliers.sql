-- uses: monthly_rents
SELECT *
FROM (
    SELECT region, own.date_id, own.rental_price_index,
           median(near.rental_price_index) AS expected_index,
           own.rental_price_index / expected_index AS ratio, CAST(count(*) AS INTEGER) AS neighbours
    FROM monthly_rents own
    JOIN monthly_rents near USING (region)
    WHERE abs(date_diff('month', own.month, near.month)) BETWEEN 1 AND 3
    GROUP BY region, own.date_id, own.rental_price_index
)
WHERE neighbours >= 3 AND round(ratio, 9) NOT BETWEEN 0.8 AND 1.25
