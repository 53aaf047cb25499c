WITH RECURSIVE identifiers AS (
    SELECT entry_id, contact AS identifier FROM {{contact_classify}} WHERE contact IS NOT NULL
    UNION ALL
    SELECT entry_id, PC6(postcode) || ' ' || lower(TRIMMED(naam_manege))
    FROM directory_entries
    WHERE PC6(postcode) IS NOT NULL AND lower(TRIMMED(naam_manege)) NOT IN ('', 'n.v.t.')
), spokes AS (
    SELECT entry_id, min(entry_id) OVER (PARTITION BY identifier) AS hub FROM identifiers
), links AS (
    SELECT entry_id AS source, hub AS target FROM spokes UNION SELECT hub, entry_id FROM spokes
), reached(entry_id, origin) AS (
    SELECT entry_id, entry_id FROM directory_entries
    UNION
    SELECT target, origin FROM reached JOIN links ON source = entry_id WHERE origin < target
)
SELECT entry_id, business_id, count(*) OVER (PARTITION BY business_id) AS entries
FROM (SELECT entry_id, min(origin) AS business_id FROM reached GROUP BY entry_id)
