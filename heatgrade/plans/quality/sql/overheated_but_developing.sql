-- uses: graded_steps
SELECT step_id, inspection_id, defect_id, load_factor_range, t_observed, t_max, t_environment,
       t_similar_unit
FROM graded_steps
WHERE criticality = 'DEVELOPING' AND t_max > 0 AND t_observed >= t_max
