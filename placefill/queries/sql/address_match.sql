WITH located AS (
    SELECT row_id, PC6(postcode_laden) AS pc6, regexp_extract(FOLDED(straat_huisnummer), ' ([0-9]+)', 1) AS house_number
    FROM load_locations
    WHERE pc6 IS NOT NULL AND house_number <> ''
), listed AS (
    SELECT *, PC6(postcode) AS pc6, regexp_extract(FOLDED(straat_en_huisnummer), ' ([0-9]+)', 1) AS house_number
    FROM directory_entries
)
SELECT located.*, count(entry_id) OVER (PARTITION BY row_id) AS candidates, entry_id, naam_manege AS dir_name
FROM located LEFT JOIN listed USING (pc6, house_number)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY exported_at DESC, entry_id DESC) = 1
