WITH addresses AS (
    SELECT row_id, PC6(postcode) AS pc6, FOLDED(plaats) AS town,
           nullif(regexp_replace(FOLDED(straat), ' [0-9].*', ''), 'n.v.t.') AS street
    FROM (
        SELECT row_id, postcode_laden AS postcode, straat_huisnummer AS straat, plaats FROM load_locations
        UNION ALL
        SELECT NULL, postcode, straat_en_huisnummer, plaats FROM directory_entries
    )
), winners AS (
    SELECT town, street, pc6, count(*) AS votes, count(*) OVER (PARTITION BY town, street) AS candidates
    FROM addresses
    WHERE pc6 IS NOT NULL
    GROUP BY town, street, pc6
    QUALIFY row_number() OVER (PARTITION BY town, street ORDER BY votes DESC, pc6) = 1
)
SELECT row_id, winners.pc6 AS proposed_pc6, coalesce(votes, 0) AS votes, coalesce(candidates, 0) AS candidates
FROM addresses JOIN {{postcode_classify}} USING (row_id) LEFT JOIN winners USING (town, street)
WHERE pc_type IS NULL
