-- uses: fact_listings
SELECT * FROM fact_listings
