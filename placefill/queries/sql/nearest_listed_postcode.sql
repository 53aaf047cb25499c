SELECT k.pc6, d.pc6 AS nearest_pc6,
       abs(26 * (ascii(k.pc6[5]) - ascii(d.pc6[5])) + ascii(k.pc6[6]) - ascii(d.pc6[6]))::INT AS distance,
       d.name AS dir_name
FROM {{location_key_set}} k
LEFT JOIN {{directory_one_per_postcode}} d ON left(d.pc6, 4) = left(k.pc6, 4)
QUALIFY row_number() OVER (PARTITION BY k.pc6 ORDER BY distance, d.pc6) = 1 AND distance IS DISTINCT FROM 0
