WITH cells AS (
    SELECT business_id, row_number() OVER (ORDER BY exported_at, entry_id) AS recency, PC6(postcode) AS pc6,
           TRIMMED(naam_manege) AS name, TRIMMED(straat_en_huisnummer) AS street, TRIMMED(plaats) AS town, kind, contact
    FROM directory_entries JOIN {{business_clusters}} USING (entry_id) JOIN {{contact_classify}} USING (entry_id)
), merged AS (
    SELECT business_id,
           arg_max(pc6, recency) FILTER (pc6 IS NOT NULL) AS pc6,
           arg_max(name, recency) FILTER (name NOT IN ('', 'n.v.t.')) AS name,
           arg_max(street, recency) FILTER (street NOT IN ('', 'n.v.t.')) AS street,
           arg_max(town, recency) FILTER (town NOT IN ('', 'n.v.t.')) AS town,
           arg_max(contact, recency) FILTER (kind = 'kvk') AS kvk_nummer,
           arg_max(contact, recency) FILTER (kind = 'phone') AS phone,
           count(*) AS entries
    FROM cells
    GROUP BY business_id
)
SELECT merged.*, coalesce(location_rows, 0) AS loads FROM merged LEFT JOIN {{location_key_set}} USING (pc6)
