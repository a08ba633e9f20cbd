-- uses: counted_sightings
SELECT date_id, region, avg(asking_price) FILTER (asking_price > 0) AS avg_asking_price,
       count(*) AS num_listings,
       avg(CAST(seen_at AS DATE) - listed_on) FILTER (listed_on <= CAST(seen_at AS DATE))
           AS days_on_market
FROM counted_sightings
GROUP BY date_id, region
