SELECT l.*, d.name AS dir_name, d.street AS dir_street, d.town AS dir_town, d.kvk_nummer AS dir_kvk_nummer
FROM (SELECT *, PC6(postcode_laden) AS pc6 FROM load_locations) l
LEFT JOIN {{directory_one_per_postcode}} d ON d.pc6 = l.pc6
