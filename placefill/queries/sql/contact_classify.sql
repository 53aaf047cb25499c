WITH bare AS (
    SELECT entry_id, NO_FLOAT_SUFFIX(joined) AS number
    FROM (SELECT entry_id, regexp_replace(telefoonnummer, '[\pZ\t-\r\x{85}-]', '', 'g') AS joined FROM directory_entries)
)
SELECT entry_id,
       CASE WHEN coalesce(number, '') IN ('', 'n.v.t.') THEN 'missing'
            WHEN regexp_full_match(number, '(\+31|0031|0)[1-9][0-9]{8}') THEN 'phone'
            WHEN regexp_full_match(number, '[0-9]{6,8}') AND trim(number, '0') <> '' THEN 'kvk'
            ELSE 'other' END AS kind,
       CASE kind WHEN 'phone' THEN '+31' || right(number, 9) WHEN 'kvk' THEN lpad(number, 8, '0') END AS contact
FROM bare
