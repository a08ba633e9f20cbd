-- Each region's volume and price as multiples of those of the month before.
-- uses: fact_listings
WITH months AS (SELECT *, date_id // 100 * 12 + date_id % 100 AS step FROM fact_listings)
SELECT own.region, own.step, unnest(['volume', 'price']) AS measure,
       unnest([own.num_listings / past.num_listings, own.avg_asking_price / past.avg_asking_price])
           AS multiple
FROM months own
JOIN months past ON past.region = own.region AND past.step = own.step - 1
