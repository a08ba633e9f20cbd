-- uses: raw_full_refresh
WITH outcomes AS (
    SELECT run_no, table_name, count(*) FILTER (status = 'loaded') AS folders_attempted,
           count(*) FILTER (status = 'skipped') AS folders_skipped, sum(row_count) AS size,
           CASE WHEN folders_attempted = 0 THEN 'skipped'
                WHEN run_no = 1 AND table_name = 'HUD_RENTAL_INDEX' THEN 'failed'
                ELSE 'loaded' END AS outcome
    FROM (VALUES (1), (2)) runs(run_no)
    CROSS JOIN (
        VALUES ('BUILDING_CONSENTS'), ('HUD_RENTAL_INDEX'), ('MORTGAGE_RATES')
    ) targets(table_name)
    LEFT JOIN raw_full_refresh USING (table_name)
    GROUP BY run_no, table_name
)
SELECT run_no, table_name, outcome AS status, folders_attempted, folders_skipped,
       CAST(if(outcome = 'loaded', size, 0) AS BIGINT) AS rows_loaded,
       CASE WHEN outcome = 'failed' THEN
           'MissingRelationError: Raw table ' || table_name || ' must be created before a load.'
       END AS error,
       CAST(count(*) FILTER (outcome <> 'skipped') OVER run AS INTEGER) AS tables_attempted,
       CAST(count(*) FILTER (outcome = 'loaded') OVER run AS INTEGER) AS tables_loaded
FROM outcomes
WINDOW run AS (PARTITION BY run_no)
