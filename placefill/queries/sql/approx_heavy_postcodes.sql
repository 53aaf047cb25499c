SELECT pc6, location_rows
FROM {{location_key_set}}
QUALIFY location_rows * 200 >= sum(location_rows) OVER ()
