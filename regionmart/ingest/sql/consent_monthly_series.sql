-- uses: consent_body
WITH opened AS (
    SELECT *, min(row_idx) FILTER (STRIP(period) = 'Month') OVER (PARTITION BY file_id) AS opens
    FROM consent_body
), closed AS (
    SELECT *,
           min(row_idx) FILTER (row_idx > opens AND period IS NOT NULL AND NUMBER(period) IS NULL)
               OVER (PARTITION BY file_id) AS closes
    FROM opened
), block AS (
    SELECT *,
           last_value(period IGNORE NULLS)
               OVER (PARTITION BY file_id ORDER BY row_idx) AS year_text,
           list_position(
               string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '),
               lower(left(STRIP(beside_period), 3))) AS month
    FROM closed
    WHERE row_idx > opens AND (closes IS NULL OR row_idx < closes)
)
SELECT file_id, row_idx, CAST(WHOLE(year_text) * 100 + month AS INTEGER) AS date_id,
       WHOLE(houses) AS houses, WHOLE(all_dwellings) AS all_dwellings
FROM block
WHERE month IS NOT NULL AND WHOLE(year_text) BETWEEN 2001 AND 2099
