-- uses: ingest_listings
SELECT response_id, CAST(date_trunc('week', pages.fetched_at) AS DATE) AS pull_week, outcome,
       count(listing_id) AS stored_rows, max(len(entries)) - count(listing_id) AS rejected_entries
FROM response_pages pages
LEFT JOIN ingest_listings USING (response_id)
GROUP BY response_id, pull_week, outcome
