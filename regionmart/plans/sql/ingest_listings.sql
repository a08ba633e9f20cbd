-- uses: response_pages
WITH entries AS (
    SELECT response_id, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS entry_idx,
           fetched_at,
           json_extract(unnest(entries), [
               '$.listing_id', '$.region', '$.property_type', '$.bedrooms', '$.floor_area_sqm',
               '$.price.method', '$.price.amount', '$.listed_on', '$.headline']) AS fields
    FROM response_pages
), typed AS (
    SELECT *,
           [CASE WHEN json_type(f) IN ('BIGINT', 'UBIGINT') THEN try_cast(f AS BIGINT) END
               FOR f IN fields] AS integers,
           [CASE WHEN json_type(f) = 'VARCHAR' THEN json_extract_string(f, '$') END FOR f IN fields]
               AS texts,
           texts[8] AS listed_text
    FROM entries
)
SELECT response_id, entry_idx, fetched_at, integers[1] AS listing_id, texts[2] AS region,
       texts[3] AS property_type, try_cast(integers[4] AS INTEGER) AS bedrooms,
       try_cast(integers[5] AS INTEGER) AS floor_area_sqm, texts[6] AS price_method,
       integers[7] AS asking_price, DATE_IN(listed_text) AS listed_on, texts[9] AS headline
FROM typed
WHERE listing_id IS NOT NULL
