SELECT row_id, l.pc6, entry_id, exported_at, naam_manege AS dir_name
FROM (SELECT row_id, loaded_at, PC6(postcode_laden) AS pc6 FROM load_locations) l
LEFT JOIN (SELECT *, PC6(postcode) AS pc6 FROM directory_entries) d ON d.pc6 = l.pc6 AND exported_at <= loaded_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY nullif(naam_manege, '') NULLS LAST, file_name, entry_id) = 1
