WITH listed AS (
    SELECT DISTINCT FOLDED(naam_manege) AS name FROM directory_entries
), members AS (
    SELECT DISTINCT FOLDED(naam_manege) AS name
    FROM lookup_entries
    WHERE NOT regexp_matches(naam_manege, '^(Geen FNRS-bedrijf|Geen klikbaar resultaat|Fout)')
), trigrams AS (
    SELECT name, len(all_trigrams) AS size, unnest(all_trigrams) AS trigram
    FROM (
        SELECT name, list_distinct([substring(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS all_trigrams
        FROM (SELECT name FROM listed UNION SELECT name FROM members)
    )
)
SELECT d.name AS dir_name, m.name AS lookup_name, count(*) / (d.size + m.size - count(*)) AS similarity
FROM (SELECT * FROM trigrams JOIN listed USING (name)) d
JOIN (SELECT * FROM trigrams JOIN members USING (name)) m USING (trigram)
GROUP BY d.name, m.name, d.size, m.size
HAVING similarity >= 0.7
