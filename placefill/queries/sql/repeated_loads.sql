SELECT row_id, min(row_id) OVER same AS first_row_id, count(*) OVER same AS copies,
       PC6(postcode_laden) AS pc6, loaded_at, weight_kg
FROM load_locations
WHERE loaded_at IS NOT NULL
WINDOW same AS (
    PARTITION BY postcode_laden, loaded_at, weight_kg, naam_stal, straat_huisnummer, plaats, tel_nummer, kvk_nummer
)
QUALIFY row_id > first_row_id
