WITH cells AS (
    SELECT coalesce(pc_type, 'other') AS pc_type,
           unnest(['naam_stal', 'straat_huisnummer', 'plaats', 'tel_nummer', 'kvk_nummer']) AS column_name,
           unnest([naam_stal, straat_huisnummer, plaats, tel_nummer, kvk_nummer]) AS cell
    FROM load_locations JOIN {{postcode_classify}} USING (row_id)
)
SELECT pc_type, column_name, count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (TRIMMED(cell) = '') AS blank_cells, count(NON_BLANK(cell)) AS filled_cells
FROM cells
GROUP BY pc_type, column_name
