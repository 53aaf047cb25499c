SELECT DISTINCT run_id, coalesce(province, lower(TRIMMED(piece))) AS label,
       coalesce(province, lower(TRIMMED(piece))) IN (SELECT province FROM province_variants) AS known
FROM (SELECT run_id, unnest(string_split(provinces, ',')) AS piece FROM crawl_runs WHERE provinces <> '')
LEFT JOIN province_variants ON spelling = lower(TRIMMED(piece))
