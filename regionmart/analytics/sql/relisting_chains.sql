WITH RECURSIVE links AS (
    SELECT listing_id AS id, relisted_from AS other FROM listing_snapshots
    UNION
    SELECT relisted_from, listing_id FROM listing_snapshots
),
reached AS (
    SELECT listing_id, listing_id AS id FROM listing_snapshots
    UNION
    SELECT listing_id, other FROM reached JOIN links USING (id) WHERE other IS NOT NULL
)
SELECT reached.listing_id, min(id) AS chain_id, count(DISTINCT id) AS chain_listings,
       CAST(min(seen_at) AS DATE) AS first_seen, CAST(max(seen_at) AS DATE) AS last_seen,
       CAST(last_seen - first_seen AS INTEGER) AS chain_days
FROM reached JOIN listing_snapshots seen ON seen.listing_id = id
GROUP BY reached.listing_id
