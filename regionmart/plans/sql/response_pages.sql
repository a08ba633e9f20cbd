-- Each API response once, with its outcome and, if it is good, its entries.
SELECT response_id, fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(page, '$.listings') = 'ARRAY' THEN 'loaded'
            ELSE 'bad_body' END AS outcome,
       if(outcome = 'loaded', json_extract(page, '$.listings[*]'), []) AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS page FROM listing_responses)
