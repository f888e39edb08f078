-- uses: graded_steps
SELECT s.*, i.equipment_id, i.inspector_id, i.started_at AS inspected_at,
       i.synced_at AS inspection_synced_at, d.status AS defect_status, d.detected_at, d.resolved_at,
       e.plant_id, e.facility_id, e.facility_name, e.equipment_path, e.equipment_type_name,
       e.facility_name || ' > ' || e.equipment_path AS full_equipment_name,
       if(contains(e.equipment_type_name, 'двигатель'), 'MOTOR', 'PANEL') AS is_panel,
       who.id IS NOT NULL AS has_inspector, who.full_name, who.position
FROM graded_steps s
JOIN inspection i ON i.id = s.inspection_id AND NOT i.is_deleted
JOIN equipment_defect d ON d.id = s.defect_id AND NOT d.is_deleted
JOIN equipment e ON e.id = i.equipment_id
LEFT JOIN inspector who ON who.id = i.inspector_id
