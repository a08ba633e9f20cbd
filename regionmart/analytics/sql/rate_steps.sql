-- The one-year special rate's change on the month before.
-- uses: one_year_rates
WITH months AS (SELECT *, date_id // 100 * 12 + date_id % 100 AS step FROM one_year_rates)
SELECT own.step, round(own.one_year_rate - past.one_year_rate, 6) AS rate_change
FROM months own
JOIN months past ON past.step = own.step - 1
