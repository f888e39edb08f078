-- uses: graded_steps, plant_facilities
-- The history of all equipment as it stood on the first day of the period and on the report day.
SELECT first_day, e.id AS equipment_id, f.plant_id,
       list(d.unit_name ORDER BY s.started_at DESC, step_id DESC) AS history_unit_name,
       list(s.started_at ORDER BY s.started_at DESC, step_id DESC) AS history_detected_at,
       list(t_sticker ORDER BY s.started_at DESC, step_id DESC) AS history_t_sticker,
       list(t_observed ORDER BY s.started_at DESC, step_id DESC) AS history_t_observed,
       list(t_environment ORDER BY s.started_at DESC, step_id DESC) AS history_t_environment,
       list(t_excess ORDER BY s.started_at DESC, step_id DESC) AS history_t_excess
FROM graded_steps s
JOIN (VALUES (DATE '2026-02-01'), (DATE '2026-03-17')) days(first_day)
  ON s.started_at >= '2026-01-01' AND s.started_at < first_day
JOIN equipment_defect d ON d.id = s.defect_id AND NOT d.is_deleted
JOIN equipment e ON e.id = d.equipment_id
JOIN plant_facilities f USING (facility_id)
WHERE s.inspection_id IN (SELECT id FROM inspection WHERE NOT is_deleted)
GROUP BY ALL
