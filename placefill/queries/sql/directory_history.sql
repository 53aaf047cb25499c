WITH exports AS (
    SELECT PC6(postcode) AS pc6, coalesce(lower(TRIMMED(naam_manege)), '') AS name_key,
           straat_en_huisnummer AS street, plaats AS town, TRIMMED(number) AS contact, exported_at AS valid_from
    FROM (SELECT *, NO_FLOAT_SUFFIX(telefoonnummer) AS number FROM directory_entries)
    WHERE pc6 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pc6, name_key, exported_at ORDER BY entry_id DESC) = 1
), changed AS (
    SELECT *
    FROM exports
    QUALIFY [street, town, contact] IS DISTINCT FROM
            lag([street, town, contact]) OVER (PARTITION BY pc6, name_key ORDER BY valid_from)
)
SELECT pc6, name_key, row_number() OVER business AS version_no, street, town, contact, valid_from,
       lead(valid_from) OVER business AS valid_to
FROM changed
WINDOW business AS (PARTITION BY pc6, name_key ORDER BY valid_from)
