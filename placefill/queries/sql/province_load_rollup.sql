WITH labelled AS (
    SELECT PC6(postcode_laden) AS pc6, coalesce(file_name, 'unmatched') AS file,
           coalesce(strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS period, weight_kg
    FROM load_locations LEFT JOIN {{directory_one_per_postcode}} d ON d.pc6 = PC6(postcode_laden)
)
SELECT CASE WHEN file IS NULL THEN 'total' WHEN period IS NULL THEN 'file' ELSE 'month' END AS level,
       coalesce(file, 'all') AS file_name, coalesce(period, 'all') AS load_month, count(*) AS loads,
       coalesce(sum(weight_kg), 0)::BIGINT AS weight_kg, count(DISTINCT pc6) AS postcodes
FROM labelled
GROUP BY ROLLUP (file, period)
