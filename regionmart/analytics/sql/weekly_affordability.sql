-- uses: located_sightings, benchmark_readings
WITH weekly AS (
    FROM located_sightings
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, week_start ORDER BY seen_at DESC, sighting_id DESC) = 1
), daily AS (
    SELECT rate_date, avg(rate_pct) AS rate
    FROM benchmark_readings
    WHERE rate_date IS NOT NULL AND rate_pct > 0
    GROUP BY rate_date
)
SELECT week_start, region, count(*) AS priced_listings, avg(asking_price) AS avg_asking_price,
       avg(rate) AS avg_current_rate, avg(asking_price / rate) AS affordability_index
FROM weekly
ASOF LEFT JOIN daily ON CAST(seen_at AS DATE) >= rate_date
WHERE asking_price > 0
GROUP BY week_start, region
