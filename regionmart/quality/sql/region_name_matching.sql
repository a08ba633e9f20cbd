-- uses: located_sightings, stg_rental_index
WITH listed AS (
    SELECT region, count(*) AS sightings FROM located_sightings GROUP BY region
), known AS (
    SELECT DISTINCT region AS name FROM stg_rental_index WHERE region <> ''
), near AS (
    SELECT region, min(name) AS nearest, count(*) AS found
    FROM (SELECT region FROM listed EXCEPT SELECT name FROM known)
    JOIN known ON abs(length(region) - length(name)) <= 1
    WHERE list_bool_or([
        left(region, i) = left(name, i) AND (
            substr(region, i + 2) IN (substr(name, i + 1), substr(name, i + 2))
            OR substr(region, i + 1) = substr(name, i + 2))
        FOR i IN range(length(region) + 1)])
    GROUP BY region
)
SELECT region, listed.sightings,
       CASE WHEN name IS NOT NULL THEN 'exact'
            WHEN found = 1 THEN 'near'
            WHEN found > 1 THEN 'ambiguous'
            ELSE 'none' END AS match_kind,
       coalesce(name, nearest) AS rental_region,
       if(name IS NOT NULL, 1, coalesce(found, 0)) AS candidates
FROM listed
LEFT JOIN known ON name = region
LEFT JOIN near USING (region)
