WITH forms AS (
    SELECT row_id, coalesce(COMPACT(postcode_laden), '') AS pc_clean, SPACELESS(postcode_laden) AS pc_norm,
           upper(TRIMMED(postcode_laden)) AS pc_search
    FROM load_locations
)
SELECT *,
       CASE WHEN regexp_full_match(pc_clean, '[0-9]{4}[A-Z]{2}') THEN 'NL6'
            WHEN regexp_full_match(pc_clean, '[0-9]{4}') THEN 'BE'
            WHEN regexp_full_match(pc_clean, '[0-9]{5}') THEN 'DE' END AS pc_type,
       PC6(pc_clean) AS pc6
FROM forms
