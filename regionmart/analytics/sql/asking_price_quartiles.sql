-- uses: counted_sightings
SELECT region, date_id // 100 AS year, count(*) AS prices,
       quantile_cont(asking_price, 0.25) AS lower_quartile,
       quantile_cont(asking_price, 0.5) AS median_price,
       quantile_cont(asking_price, 0.75) AS upper_quartile
FROM counted_sightings
WHERE asking_price > 0
GROUP BY ALL
