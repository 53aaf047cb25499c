WITH classified AS (
    SELECT *, PC6(postcode) AS pc6,
           CASE naam_manege WHEN 'Fout' THEN 'error' WHEN 'Geen FNRS-bedrijf' THEN 'none'
                            WHEN 'Geen klikbaar resultaat' THEN 'no_link'
                            WHEN 'Geen FNRS-bedrijf (postcode mismatch)' THEN 'mismatch' ELSE 'found' END AS status
    FROM lookup_entries
)
SELECT pc6, line_id, status, CASE WHEN status = 'found' THEN naam_manege END AS name,
       count(*) OVER (PARTITION BY pc6) AS attempts, count(*) FILTER (status = 'error') OVER (PARTITION BY pc6) AS errors
FROM classified
WHERE pc6 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pc6 ORDER BY status = 'error', looked_up_at DESC, line_id DESC) = 1
