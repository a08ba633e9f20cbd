-- uses: sightings
WITH ranked AS (
    SELECT *, sighting_id > min(sighting_id) OVER (PARTITION BY listing_id, week_start) AS is_repeat
    FROM sightings
), verdicts AS (
    SELECT date_id,
           unnest(['region_present', 'price_positive', 'price_when_asking', 'bedrooms_in_range',
                   'listed_before_seen', 'once_per_week']) AS rule_name,
           unnest([coalesce(trim(region, ' '), '') = '', asking_price <= 0,
                   price_method = 'asking' AND asking_price IS NULL, bedrooms < 0 OR bedrooms > 20,
                   listed_on > CAST(seen_at AS DATE), is_repeat]) AS fails
    FROM ranked
)
SELECT date_id, rule_name, count(*) AS checked, count(*) FILTER (fails) AS failed,
       failed / checked AS failed_share
FROM verdicts
GROUP BY date_id, rule_name
