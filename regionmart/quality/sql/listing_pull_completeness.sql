-- uses: stream_listing_ingest, ingest_listings
WITH pages AS (
    SELECT *, if(outcome = 'loaded', body, NULL) AS good,
           if(json_type(good, 'page') LIKE '%BIGINT', try_cast(good -> 'page' AS BIGINT), NULL)
               AS page,
           if(json_type(good, 'total') LIKE '%BIGINT', try_cast(good -> 'total' AS BIGINT), NULL)
               AS total
    FROM stream_listing_ingest JOIN listing_responses USING (response_id)
), pulls AS (
    SELECT pull_week, count(DISTINCT response_id) AS responses,
           count(DISTINCT response_id) FILTER (outcome != 'loaded') AS failed,
           max(total) AS announced, count(DISTINCT listing_id) AS received,
           greatest(max(stored_rows + rejected_entries), 1) AS page_size
    FROM pages LEFT JOIN ingest_listings USING (response_id)
    GROUP BY pull_week
), numbered AS (
    SELECT pull_week, count(*) AS loaded, max(page) - count(*) AS gaps, sum(entries) AS entries
    FROM (SELECT pull_week, page, max(stored_rows + rejected_entries) AS entries
          FROM pages WHERE page > 0 GROUP BY ALL)
    GROUP BY pull_week
), weeks AS (
    SELECT CAST(unnest(generate_series(min(pull_week), max(pull_week), INTERVAL 7 DAY)) AS DATE)
               AS pull_week
    FROM pulls
)
SELECT pull_week, coalesce(responses, 0) AS responses, coalesce(failed, 0) AS failed_responses,
       coalesce(loaded, 0) AS loaded_pages,
       if(loaded > 0, greatest(gaps, CAST(ceil((announced - entries) / page_size) AS BIGINT)), NULL)
           AS missing_pages,
       announced AS announced_listings, coalesce(received, 0) AS received_listings,
       if(announced > 0, received / announced, NULL) AS coverage,
       missing_pages IS NOT DISTINCT FROM 0 AS is_complete
FROM weeks LEFT JOIN pulls USING (pull_week) LEFT JOIN numbered USING (pull_week)
