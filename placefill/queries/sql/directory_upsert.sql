SELECT PC6(postcode) AS pc6, coalesce(lower(TRIMMED(naam_manege)), '') AS name_key, entry_id, naam_manege AS name,
       straat_en_huisnummer AS street, plaats AS town, telefoonnummer AS contact,
       min(exported_at) OVER business AS first_seen, max(exported_at) OVER business AS last_seen,
       count(*) OVER business AS entries
FROM directory_entries
WHERE pc6 IS NOT NULL
WINDOW business AS (PARTITION BY pc6, name_key)
QUALIFY row_number() OVER (PARTITION BY pc6, name_key ORDER BY exported_at DESC, entry_id DESC) = 1
