-- uses: mart_affordability
SELECT CASE grouping(region, year, quarter)
           WHEN 0 THEN 'region_quarter' WHEN 1 THEN 'region_year' WHEN 3 THEN 'region'
           WHEN 5 THEN 'year' ELSE 'total' END AS grain,
       region, year, quarter, count(*) AS mart_rows,
       count(*) FILTER (supply_pressure = 'High Pressure') AS high_rows,
       count(*) FILTER (supply_pressure = 'Moderate Pressure') AS moderate_rows,
       count(*) FILTER (supply_pressure = 'Low Pressure') AS low_rows,
       avg(rental_price_index) AS avg_rental_index, avg(affordability_index) AS avg_affordability
FROM (SELECT *, CAST(quarter(period) AS INTEGER) AS quarter FROM mart_affordability)
WHERE period IS NOT NULL
GROUP BY GROUPING SETS ((region, year, quarter), (region, year), (region), (year), ())
