-- uses: graded_steps
WITH readings AS (
    SELECT s.*, i.equipment_id
    FROM graded_steps s JOIN inspection i ON i.id = s.inspection_id AND NOT i.is_deleted
    WHERE t_observed IS NOT NULL AND t_environment IS NOT NULL
)
SELECT d.id AS defect_id, d.equipment_id, r.step_id AS check_step_id,
       (epoch_us(r.started_at) - epoch_us(d.resolved_at)) / 86400e6 AS days_to_check,
       r.criticality_load_numeric AS camera_grade,
       CASE WHEN r.step_id IS NULL THEN 'UNCHECKED'
            WHEN camera_grade < 3 THEN 'STILL_HOT'
            WHEN r.load_factor_range = 'LOW' THEN 'INCONCLUSIVE'
            ELSE 'CONFIRMED' END AS outcome
FROM equipment_defect d
LEFT JOIN readings r
  ON r.equipment_id = d.equipment_id AND r.unit_name = d.unit_name AND r.started_at >= d.resolved_at
WHERE NOT d.is_deleted AND d.status = 'RESOLVED' AND d.resolved_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY r.started_at, r.step_id) = 1
