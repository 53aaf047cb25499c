WITH traffic AS (
    SELECT PC6(postcode_laden) AS pc6, count(*) AS location_rows, count(*) - count(NON_BLANK(naam_stal)) AS unnamed_rows,
           max(loaded_at) AS last_loaded_at
    FROM load_locations
    WHERE pc6 IS NOT NULL
    GROUP BY pc6
)
SELECT *, (SELECT count(*) FROM lookup_entries WHERE PC6(postcode) = traffic.pc6) AS lookups
FROM traffic
WHERE pc6 NOT IN (SELECT pc6 FROM {{source_agreement}})
