-- uses: graded_findings, inspected_steps
SELECT f.step_id, p.step_id AS previous_step_id, p.started_at AS previous_at,
       p.t_observed AS previous_t_observed, f.t_observed - p.t_observed AS t_change
FROM graded_findings f
LEFT JOIN inspected_steps p
  ON p.equipment_id = f.equipment_id AND p.unit_name = f.unit_name
 AND p.started_at < f.started_at AND p.t_observed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.step_id ORDER BY p.started_at DESC, p.step_id DESC) = 1
