-- A 30-year loan of four fifths of the price.
-- uses: fact_listings, one_year_rates
WITH loans AS (
    SELECT date_id, region, avg_asking_price, one_year_rate, 0.8 * avg_asking_price AS loan,
           (one_year_rate / 1200) / (1 - pow(1 + one_year_rate / 1200, -360)) AS instalment
    FROM fact_listings JOIN one_year_rates USING (date_id)
    WHERE avg_asking_price IS NOT NULL AND one_year_rate > 0
)
SELECT now.date_id, now.region, now.avg_asking_price, now.one_year_rate,
       now.loan * now.instalment AS monthly_repayment,
       (now.loan - earlier.loan) * (now.instalment + earlier.instalment) / 2 AS price_effect,
       (now.instalment - earlier.instalment) * (now.loan + earlier.loan) / 2 AS rate_effect
FROM loans now
LEFT JOIN loans earlier ON (earlier.region, earlier.date_id) = (now.region, now.date_id - 100)
