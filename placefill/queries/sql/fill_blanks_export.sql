SELECT row_id, postcode_laden, loaded_at, weight_kg,
       coalesce(NON_BLANK(l.naam_stal), h.name) AS naam_stal,
       coalesce(NON_BLANK(l.straat_huisnummer), h.street) AS straat_huisnummer,
       coalesce(NON_BLANK(l.plaats), h.town) AS plaats,
       coalesce(NON_BLANK(l.tel_nummer), h.phone) AS tel_nummer,
       coalesce(NO_FLOAT_SUFFIX(l.kvk_nummer), '') AS kvk_nummer
FROM load_locations l
LEFT JOIN {{lookup_one_per_postcode}} h ON h.pc6 = LOOKUP_KEY(postcode_laden)
