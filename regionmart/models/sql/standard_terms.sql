-- The eight terms that staging keeps.
SELECT unnest(
    ['Floating', '6 months', '1 year', '18 months', '2 years', '3 years', '4 years', '5 years']
) AS term
