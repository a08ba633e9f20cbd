-- uses: rate_sheet_melt, standard_terms, known_series
SELECT dataset, column_name, bad_value, count(*) AS row_count,
       nullif(count(DISTINCT file_id), 0) AS file_count
FROM (
    SELECT 'landed' AS dataset, 'term' AS column_name, term AS bad_value, file_id
    FROM rate_sheet_melt ANTI JOIN standard_terms USING (term)
    UNION ALL
    SELECT 'loaded', 'term', term, NULL
    FROM raw_mortgage_rates ANTI JOIN standard_terms USING (term)
    UNION ALL
    SELECT 'loaded', 'series', series, NULL
    FROM raw_mortgage_rates ANTI JOIN known_series USING (series)
)
WHERE bad_value IS NOT NULL
GROUP BY ALL
