-- uses: graded_steps
SELECT step_id, i.equipment_id, s.unit_name, s.started_at, criticality, t_over_max_excess
FROM graded_steps s JOIN inspection i ON i.id = s.inspection_id AND NOT i.is_deleted
WHERE defect_id IS NULL AND s.started_at IS NOT NULL AND criticality_numeric < 3
  AND i.equipment_id IS NOT NULL
  AND NOT EXISTS (
      FROM equipment_defect d
      WHERE NOT d.is_deleted AND d.equipment_id = i.equipment_id AND d.unit_name = s.unit_name
        AND d.detected_at <= s.started_at
        AND (d.resolved_at IS NULL OR d.resolved_at > s.started_at))
