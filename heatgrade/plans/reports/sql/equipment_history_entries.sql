-- uses: graded_steps, plant_facilities
SELECT d.equipment_id, f.plant_id, s.started_at, step_id, d.unit_name, t_sticker, t_observed,
       t_environment, t_excess
FROM graded_steps s
JOIN equipment_defect d ON d.id = s.defect_id AND NOT d.is_deleted
JOIN equipment e ON e.id = d.equipment_id
JOIN plant_facilities f USING (facility_id)
WHERE date_trunc('month', s.started_at) = '2026-01-01'
  AND s.inspection_id IN (SELECT id FROM inspection WHERE NOT is_deleted)
