SELECT PC6(postcode_laden) AS pc6, count(*) AS location_rows
FROM load_locations
WHERE pc6 IS NOT NULL
GROUP BY pc6
