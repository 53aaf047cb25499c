SELECT row_id, e.pc6,
       coalesce(NON_BLANK(naam_stal), NON_BLANK(dir_name), NON_BLANK(h.name)) AS name,
       coalesce(NON_BLANK(straat_huisnummer), NON_BLANK(dir_street), NON_BLANK(h.street)) AS street,
       coalesce(NON_BLANK(plaats), NON_BLANK(dir_town), NON_BLANK(h.town)) AS town,
       coalesce(NON_BLANK(tel_nummer), NON_BLANK(h.phone)) AS phone,
       coalesce(NON_BLANK(own_number), NON_BLANK(dir_kvk_nummer)) AS kvk_nummer,
       CASE WHEN TRIMMED(naam_stal) <> '' THEN 'own' WHEN TRIMMED(dir_name) <> '' THEN 'directory'
            WHEN TRIMMED(h.name) <> '' THEN 'lookup' ELSE 'none' END AS name_source
FROM (SELECT *, NO_FLOAT_SUFFIX(kvk_nummer) AS own_number FROM {{directory_enrich_export}}) e
LEFT JOIN {{lookup_one_per_postcode}} h ON h.pc6 = LOOKUP_KEY(postcode_laden)
