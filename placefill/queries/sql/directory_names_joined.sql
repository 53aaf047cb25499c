WITH spellings AS (
    SELECT PC6(postcode) AS pc6, TRIMMED(naam_manege) AS name
    FROM directory_entries
    WHERE pc6 IS NOT NULL AND name NOT IN ('', 'n.v.t.')
    QUALIFY row_number() OVER (PARTITION BY pc6, lower(name) ORDER BY file_name, entry_id) = 1
)
SELECT pc6, string_agg(name, ' | ' ORDER BY name) AS names, count(*) AS name_count FROM spellings GROUP BY pc6
