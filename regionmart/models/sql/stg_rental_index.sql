SELECT STANDARD(r.region) AS region, DATE_IN(r.period) AS period,
       NUMBER(r.rental_price_index) AS rental_price_index,
       NUMBER(r.annual_change) AS annual_change_pct
FROM raw_rental_index r
WHERE COLUMNS(r.* EXCLUDE (annual_change)) IS NOT NULL
