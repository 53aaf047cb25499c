WITH earlier AS (
    SELECT PC6(postcode) AS pc6, entry_id, naam_manege AS name
    FROM directory_entries
    WHERE exported_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY pc6 ORDER BY nullif(naam_manege, '') NULLS LAST, file_name, entry_id) = 1
)
SELECT row_id, later.pc6, CASE WHEN earlier.entry_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
       earlier.entry_id AS old_entry_id, earlier.name AS old_name, later.entry_id AS new_entry_id, later.name AS new_name
FROM load_locations
JOIN {{directory_one_per_postcode}} later ON later.pc6 = PC6(postcode_laden)
LEFT JOIN earlier ON earlier.pc6 = later.pc6
WHERE earlier.entry_id IS DISTINCT FROM later.entry_id
