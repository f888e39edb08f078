-- uses: graded_findings, supervisor_scope
SELECT step_id, plant_id, full_equipment_name, unit_name, inspected_at
FROM graded_findings JOIN supervisor_scope USING (plant_id)
WHERE inspected_at::DATE BETWEEN '2026-02-01' AND '2026-04-30'
  AND facility_name = 'Главный корпус' AND regexp_matches(equipment_path, '(?s)^Секция.1')
