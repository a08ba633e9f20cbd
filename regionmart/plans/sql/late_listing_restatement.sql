-- uses: counted_sightings
WITH on_time AS (
    FROM located_sightings
    WHERE received_at < month + INTERVAL 1 MONTH + INTERVAL 3 DAY
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date_id ORDER BY seen_at DESC, sighting_id DESC) = 1
), sides AS (
    SELECT is_final, date_id, region, list(sighting_id ORDER BY sighting_id) AS ids,
           avg(asking_price) FILTER (asking_price > 0) AS price
    FROM (SELECT *, false AS is_final FROM on_time UNION ALL SELECT *, true FROM counted_sightings)
    GROUP BY is_final, date_id, region
)
SELECT date_id, region,
       CASE WHEN c.ids IS NULL THEN 'insert' WHEN f.ids IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       coalesce(len(c.ids), 0) AS closed_listings, coalesce(len(f.ids), 0) AS final_listings,
       c.price AS closed_avg_price, f.price AS final_avg_price
FROM (FROM sides WHERE NOT is_final) c
FULL JOIN (FROM sides WHERE is_final) f USING (date_id, region)
WHERE c.ids IS DISTINCT FROM f.ids
