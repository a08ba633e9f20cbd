-- The sightings that name a region, under its standard spelling.
-- uses: sightings
SELECT * REPLACE (STANDARD(region) AS region) FROM sightings WHERE trim(region, ' ') <> ''
