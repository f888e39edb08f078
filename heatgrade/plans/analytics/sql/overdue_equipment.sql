-- uses: open_defects
SELECT e.id AS equipment_id, plant_id, max(i.started_at) AS last_inspected_at,
       (DATE '2026-06-01' - max(i.started_at)::DATE)::INT AS days_since,
       (SELECT count(*) FROM open_defects d WHERE d.equipment_id = e.id) AS open_defects
FROM equipment e
LEFT JOIN inspection i
  ON i.equipment_id = e.id AND NOT i.is_deleted AND i.status = 'COMPLETED'
 AND i.started_at < '2026-06-01'
WHERE NOT e.is_deleted AND NOT e.is_container
GROUP BY e.id, plant_id
HAVING days_since IS NULL OR days_since > 60
