-- Each sighting once, with its month and week.
SELECT DISTINCT * EXCLUDE (headline), DATE_ID(seen_at) AS date_id,
       CAST(date_trunc('month', seen_at) AS DATE) AS month,
       CAST(date_trunc('week', seen_at) AS DATE) AS week_start
FROM listing_snapshots
