SELECT coalesce(left(pc6, 4), 'other') AS area, count(*) AS location_rows, count(DISTINCT pc6) AS postcodes,
       count(*) FILTER (name_source = 'own') AS from_own, count(*) FILTER (name_source = 'directory') AS from_directory,
       count(*) FILTER (name_source = 'lookup') AS from_lookup, count(*) FILTER (name_source = 'none') AS unnamed,
       count(name) / count(*) AS named_share
FROM {{enrich_two_sources}}
GROUP BY area
