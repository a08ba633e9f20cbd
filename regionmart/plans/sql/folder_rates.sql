-- Each folder's ingested rates of the standard terms.
-- uses: ingest_mortgage_rates, standard_terms
SELECT folder_id, series, DATE_ID(date) AS date_id, term, NUMBER(rate_pct) AS rate
FROM ingest_mortgage_rates
JOIN standard_terms USING (term)
