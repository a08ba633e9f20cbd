-- uses: monthly_rents
SELECT region, CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS missing_months
FROM (SELECT *, lead(month) OVER (PARTITION BY region ORDER BY month) AS next_month
      FROM monthly_rents)
WHERE missing_months > 0
