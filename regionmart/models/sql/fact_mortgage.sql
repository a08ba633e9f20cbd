-- uses: stg_mortgage_rates
SELECT DATE_ID(rate_date) AS date_id, term, series, avg(rate_pct) AS rate_pct, count(*) AS readings
FROM stg_mortgage_rates
WHERE COLUMNS(['rate_date', 'rate_pct', 'series']) IS NOT NULL
GROUP BY ALL
