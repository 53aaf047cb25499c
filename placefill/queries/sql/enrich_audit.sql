WITH joined AS (
    SELECT row_id, PC6(postcode_laden) AS pc6,
           regexp_replace(kvk_nummer, '[\pZ\t-\r\x{85}-]', '', 'g') AS kvk,
           regexp_replace(tel_nummer, '[\pZ\t-\r\x{85}-]', '', 'g') AS phone
    FROM load_locations
), typed AS (
    SELECT row_id, pc6,
           CASE WHEN regexp_full_match(kvk, '[0-9]{6,8}') AND trim(kvk, '0') <> '' THEN lpad(kvk, 8, '0')
                WHEN regexp_full_match(phone, '(\+31|0031|0)[1-9][0-9]{8}') THEN '+31' || right(phone, 9)
           END AS identifier
    FROM (SELECT row_id, pc6, NO_FLOAT_SUFFIX(kvk) AS kvk, NO_FLOAT_SUFFIX(phone) AS phone FROM joined)
), members AS MATERIALIZED {{business_clusters}}, owners AS (
    SELECT DISTINCT contact AS identifier, business_id AS typed_business_id
    FROM {{contact_classify}} JOIN members USING (entry_id)
), winners AS (
    SELECT pc6, business_id AS attached_business_id FROM {{directory_one_per_postcode}} JOIN members USING (entry_id)
)
SELECT row_id, pc6, identifier, typed_business_id, attached_business_id,
       CASE WHEN typed_business_id IS NULL THEN 'unknown'
            WHEN attached_business_id IS NULL THEN 'missed'
            WHEN typed_business_id = attached_business_id THEN 'confirmed'
            ELSE 'contradicted' END AS verdict
FROM typed LEFT JOIN owners USING (identifier) LEFT JOIN winners USING (pc6)
WHERE identifier IS NOT NULL
