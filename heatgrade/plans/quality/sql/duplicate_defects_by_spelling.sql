-- uses: open_defects
SELECT equipment_id,
       translate(regexp_replace(lower(unit_name), '[ \t\r\n\x{A0}]', '', 'g'), 'авс', 'abc')
           AS unit_key,
       count(DISTINCT unit_name) AS spellings, list(id ORDER BY id) AS defect_ids
FROM open_defects
WHERE equipment_id IS NOT NULL AND unit_key <> ''
GROUP BY ALL
HAVING spellings > 1
