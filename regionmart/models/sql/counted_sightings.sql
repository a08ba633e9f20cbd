-- The sighting through which each listing counts in a month.
-- uses: located_sightings
FROM located_sightings
QUALIFY row_number()
    OVER (PARTITION BY listing_id, date_id ORDER BY seen_at DESC, sighting_id DESC) = 1
