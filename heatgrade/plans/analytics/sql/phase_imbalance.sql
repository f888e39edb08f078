-- uses: inspected_steps
SELECT inspection_id, defect_type_id, equipment_id, count(*) OVER alike AS readings,
       t_observed - min(t_observed) OVER alike AS spread, step_id AS hottest_step_id,
       unit_name AS hottest_unit, defect_id IS NOT NULL AS has_defect
FROM inspected_steps
WHERE defect_type_id IS NOT NULL AND t_observed <> 0
WINDOW alike AS (PARTITION BY inspection_id, defect_type_id)
QUALIFY row_number() OVER (alike ORDER BY t_observed DESC, step_id) = 1 AND spread > 10
