SELECT coalesce(d.pc6, h.pc6) AS pc6,
       CASE WHEN h.pc6 IS NULL THEN 'directory' WHEN d.pc6 IS NULL THEN 'lookup' ELSE 'both' END AS known_to,
       d.name AS dir_name, h.name AS lookup_name, FOLDED(d.name) = FOLDED(h.name) AS name_agrees,
       FOLDED(d.street) = FOLDED(h.street) AS street_agrees, FOLDED(d.town) = FOLDED(h.town) AS town_agrees
FROM {{directory_one_per_postcode}} d
FULL JOIN {{lookup_one_per_postcode}} h ON d.pc6 = h.pc6
