WITH keyed AS (
    SELECT *, PC6(postcode) AS pc6, NO_FLOAT_SUFFIX(telefoonnummer) AS number FROM directory_entries
)
SELECT pc6, entry_id, file_name, naam_manege AS name, straat_en_huisnummer AS street, plaats AS town,
       TRIMMED(number) AS kvk_nummer, count(*) OVER (PARTITION BY pc6) AS entries
FROM keyed
WHERE pc6 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pc6 ORDER BY nullif(naam_manege, '') NULLS LAST, file_name, entry_id) = 1
