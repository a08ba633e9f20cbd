-- uses: monthly_rents
WITH RECURSIVE steps AS (
    SELECT region, date_id, rental_price_index AS reading, row_number() OVER series AS step,
           date_diff('month', lag(month) OVER series, month) AS months
    FROM monthly_rents
    WINDOW series AS (PARTITION BY region ORDER BY month)
), path AS (
    SELECT region, step, date_id, CAST(NULL AS DOUBLE) AS expected_index, reading AS level,
           CAST(0 AS DOUBLE) AS trend
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT s.region, s.step, s.date_id, p.level + months * p.trend AS expected,
           0.5 * reading + 0.5 * expected AS smoothed,
           0.1 * (smoothed - p.level) / months + 0.9 * p.trend
    FROM path p
    JOIN steps s ON s.region = p.region AND s.step = p.step + 1
)
SELECT * EXCLUDE (step) FROM path
