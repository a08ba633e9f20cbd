-- The one-year special rate of each month.
-- uses: benchmark_readings
SELECT rate_month AS date_id, CAST(date_trunc('month', rate_date) AS DATE) AS rate_month_start,
       avg(rate_pct) AS one_year_rate
FROM benchmark_readings
WHERE rate_date IS NOT NULL AND rate_pct IS NOT NULL
GROUP BY ALL
