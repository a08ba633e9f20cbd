-- uses: listing_steps, rate_steps
WITH points AS (
    SELECT region, measure, rate_change AS x, 100 * (multiple - 1) AS y
    FROM listing_steps
    JOIN rate_steps USING (step)
    WHERE multiple IS NOT NULL
), lines AS (
    SELECT region, measure, count(*) AS steps,
           CASE WHEN count(*) >= 3 AND min(x) < max(x)
                THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS slope,
           CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
    FROM points
    GROUP BY region, measure
)
SELECT regions.region,
       coalesce(v.steps, 0) AS volume_steps, v.slope AS volume_slope, v.r AS volume_corr,
       coalesce(p.steps, 0) AS price_steps, p.slope AS price_slope, p.r AS price_corr
FROM (SELECT DISTINCT region FROM fact_listings) regions
LEFT JOIN lines v ON v.region = regions.region AND v.measure = 'volume'
LEFT JOIN lines p ON p.region = regions.region AND p.measure = 'price'
