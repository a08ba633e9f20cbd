-- uses: counted_sightings
WITH counted AS (
    SELECT *, month = min(month) OVER (PARTITION BY listing_id) AS is_new FROM counted_sightings
), paired AS (
    SELECT coalesce(own.month, past.month + INTERVAL 1 MONTH) AS day,
           coalesce(own.region, past.region) AS region,
           CASE WHEN own.month IS NULL THEN 'departed'
                WHEN past.month IS NOT NULL THEN 'continuing'
                WHEN own.is_new THEN 'new'
                ELSE 'returning' END AS flow,
           own.asking_price > 0 AND own.asking_price < past.asking_price AS is_cut
    FROM counted own
    FULL JOIN counted past
        ON past.listing_id = own.listing_id AND past.region = own.region
        AND past.month + INTERVAL 1 MONTH = own.month
)
SELECT DATE_ID(day) AS date_id, region,
       count(*) FILTER (flow = 'new') AS new_listings,
       count(*) FILTER (flow = 'continuing') AS continuing_listings,
       count(*) FILTER (flow = 'returning') AS returning_listings,
       count(*) FILTER (flow = 'departed') AS departed_listings,
       count(*) FILTER (is_cut) AS price_cuts
FROM paired
WHERE day <= (SELECT max(month) FROM counted)
GROUP BY day, region
