-- uses: ingest_mortgage_rates, standard_terms
SELECT folder_id, series, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       list_sort(list(DISTINCT rates.term)) AS terms, count(*) - count(listed.term) AS unlisted_rows
FROM ingest_mortgage_rates rates
LEFT JOIN standard_terms listed ON listed.term = rates.term
GROUP BY folder_id, series
