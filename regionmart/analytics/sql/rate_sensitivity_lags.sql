-- uses: listing_steps, rate_steps
WITH points AS (
    SELECT measure, l.step - r.step AS lag_months, rate_change AS x, ln(multiple) AS y
    FROM listing_steps l
    JOIN rate_steps r ON r.step BETWEEN l.step - 12 AND l.step
    WHERE multiple IS NOT NULL
), wanted AS (
    SELECT unnest(['volume', 'price']) AS measure, CAST(range AS INTEGER) AS lag_months
    FROM range(13)
)
SELECT measure, lag_months, pairs, if(is_defined, slope, NULL) AS slope,
       if(is_defined, r, NULL) AS correlation
FROM (
    SELECT measure, lag_months, count(y) AS pairs, regr_slope(y, x) AS slope, corr(y, x) AS r,
           count(y) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined
    FROM wanted
    LEFT JOIN points USING (measure, lag_months)
    GROUP BY measure, lag_months
)
