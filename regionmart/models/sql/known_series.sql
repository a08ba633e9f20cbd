-- The three rate series and their labels.
FROM (
    VALUES ('mortgage_special_rates', 'Special (Discounted)'),
           ('mortgage_standard_rates', 'Standard (Carded)'),
           ('mortgage_weighted_avg', 'Weighted Average')
) labels(series, label)
