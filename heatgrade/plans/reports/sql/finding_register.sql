-- uses: graded_findings
SELECT step_id, inspection_id, defect_id, equipment_id, plant_id, inspected_at,
       full_equipment_name, defect_type_name, unit_name, defect_status, is_panel, full_name
FROM graded_findings
