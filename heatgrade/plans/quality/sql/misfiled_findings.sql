-- uses: graded_findings
SELECT step_id, defect_id, plant_id, f.equipment_id, d.equipment_id AS defect_equipment_id
FROM graded_findings f JOIN equipment_defect d ON d.id = f.defect_id
WHERE d.equipment_id IS NULL OR d.equipment_id <> f.equipment_id
