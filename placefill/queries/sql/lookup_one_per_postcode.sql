WITH usable AS (
    SELECT LOOKUP_KEY(postcode) AS pc6, line_id, nullif(naam_manege, '') AS name,
           nullif(straat_en_huisnummer, '') AS street, nullif(plaats, '') AS town, nullif(telefoonnummer, '') AS phone
    FROM lookup_entries
    WHERE NOT regexp_matches(coalesce(naam_manege, ''), '^(Geen FNRS-bedrijf|Geen klikbaar resultaat|Fout)')
), counted AS (
    SELECT min(line_id) AS line_id, count(*) AS hits, count(DISTINCT [name, street, town, phone]) AS versions
    FROM usable
    WHERE pc6 IS NOT NULL
    GROUP BY pc6
)
SELECT usable.*, hits, versions FROM usable JOIN counted USING (line_id)
