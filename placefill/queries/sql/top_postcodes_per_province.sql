SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, pc6))::INT AS position, pc6, name,
       count(*) AS loads, coalesce(sum(weight_kg), 0)::BIGINT AS weight_kg
FROM load_locations JOIN {{directory_one_per_postcode}} ON pc6 = PC6(postcode_laden)
GROUP BY file_name, pc6, name
QUALIFY position <= 10
