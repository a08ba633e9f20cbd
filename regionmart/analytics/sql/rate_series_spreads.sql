-- uses: folder_rates
SELECT folder_id, date_id, term,
       avg(rate) FILTER (series = 'mortgage_special_rates') AS special_rate,
       avg(rate) FILTER (series = 'mortgage_standard_rates') AS standard_rate,
       avg(rate) FILTER (series = 'mortgage_weighted_avg') AS weighted_rate,
       round(standard_rate - special_rate, 6) AS special_discount,
       round(weighted_rate - special_rate, 6) AS paid_over_special
FROM folder_rates
WHERE rate IS NOT NULL
GROUP BY folder_id, date_id, term
