-- uses: folder_rates
SELECT folder_id, series, date_id,
       avg(rate) FILTER (term = 'Floating') AS floating,
       avg(rate) FILTER (term = '6 months') AS months_6,
       avg(rate) FILTER (term = '1 year') AS year_1,
       avg(rate) FILTER (term = '18 months') AS months_18,
       avg(rate) FILTER (term = '2 years') AS years_2,
       avg(rate) FILTER (term = '3 years') AS years_3,
       avg(rate) FILTER (term = '4 years') AS years_4,
       avg(rate) FILTER (term = '5 years') AS years_5,
       round(years_5 - year_1, 6) AS term_spread, term_spread < 0 AS inverted
FROM folder_rates
WHERE rate IS NOT NULL
GROUP BY folder_id, series, date_id
