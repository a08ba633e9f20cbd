-- Every staged reading of the one-year special rate.
-- uses: stg_mortgage_rates
SELECT DATE_ID(rate_date) AS rate_month, rate_date, rate_pct
FROM stg_mortgage_rates
WHERE (term, series) = ('1 year', 'mortgage_special_rates')
