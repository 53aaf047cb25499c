WITH ballots AS (
    SELECT PC6(postcode_laden) AS pc6, FOLDED(plaats) AS town FROM load_locations
    UNION ALL SELECT PC6(postcode), FOLDED(plaats) FROM directory_entries
    UNION ALL SELECT PC6(postcode), FOLDED(plaats) FROM lookup_entries
)
SELECT pc6, town, count(*) AS votes, count(*) OVER (PARTITION BY pc6) AS towns,
       count(*) / sum(count(*)) OVER (PARTITION BY pc6) AS share
FROM ballots
WHERE pc6 IS NOT NULL AND town IS NOT NULL
GROUP BY pc6, town
QUALIFY row_number() OVER (PARTITION BY pc6 ORDER BY votes DESC, town) = 1
