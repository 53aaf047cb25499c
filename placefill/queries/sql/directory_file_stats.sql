WITH keyed AS (
    SELECT *, count(DISTINCT file_name) OVER (PARTITION BY pc6) AS files
    FROM (SELECT *, PC6(postcode) AS pc6 FROM directory_entries)
)
SELECT keyed.file_name, count(*) AS entries, count(*) FILTER (keyed.pc6 IS NULL) AS invalid_entries,
       count(DISTINCT keyed.pc6) AS postcodes, count(DISTINCT keyed.pc6) FILTER (files > 1) AS shared_postcodes,
       count(winner.entry_id) AS won_postcodes,
       count(*) FILTER (regexp_full_match(TRIMMED(telefoonnummer), '0[0-9]{7}')) AS leading_zero_contacts
FROM keyed
LEFT JOIN {{directory_one_per_postcode}} winner ON winner.entry_id = keyed.entry_id
GROUP BY keyed.file_name
