-- uses: standard_terms, known_series
SELECT DATE_IN(r.date) AS rate_date, term, NUMBER(r.rate_pct) AS rate_pct, series,
       coalesce(label, series) AS series_label
FROM raw_mortgage_rates r
JOIN standard_terms USING (term)
LEFT JOIN known_series USING (series)
WHERE r.date IS NOT NULL AND r.rate_pct IS NOT NULL
