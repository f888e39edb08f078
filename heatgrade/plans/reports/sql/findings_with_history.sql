-- uses: graded_findings, supervisor_scope, step_image_keys
-- uses: inspection_shift_match, shift_crews, history_before_day
-- The rows of the period's protocol and of the report day's, told apart by first_day.
SELECT periods.first_day, scope.plant_name,
       row_number() OVER (
           PARTITION BY periods.first_day, scope.plant_name
           ORDER BY full_equipment_name, defect_type_name, unit_name, step_id, work_log_id)
           AS row_no,
       step_id, work_log_id, full_equipment_name, defect_type_name, defect_type_short_name,
       unit_name, visual_image_ids, thermal_image_ids, is_sticker_present, sticker_name, t_sticker,
       is_test_ready,
       if(t_environment = 0, 1, t_environment)::DECIMAL(9, 3) AS t_environment,
       if(t_similar_unit = 0, 1, t_similar_unit)::DECIMAL(9, 3) AS t_similar_unit,
       t_observed, is_attention_required, is_resolved, t_max, t_excess, measured_current,
       nominal_current, load_factor, t_observed_excess, equipment_type_name, is_panel, detected_at,
       resolved_at, defect_status, full_name AS full_name_major, position AS position_major,
       full_names_minor, positions_minor, f.inspected_at AS started_at, history_unit_name,
       history_detected_at, history_t_sticker, history_t_observed, history_t_environment,
       history_t_excess, t_sticker_min, t_sticker_excess
FROM graded_findings f
JOIN supervisor_scope scope USING (plant_id)
JOIN (VALUES (DATE '2026-02-01', DATE '2026-04-30'), (DATE '2026-03-17', DATE '2026-03-17'))
     periods(first_day, last_day) ON f.inspected_at::DATE BETWEEN first_day AND last_day
LEFT JOIN step_image_keys USING (step_id)
LEFT JOIN inspection_shift_match USING (inspection_id)
LEFT JOIN shift_crews USING (work_log_id)
LEFT JOIN (SELECT * FROM history_before_day JOIN supervisor_scope USING (plant_id)) past
  ON past.first_day = periods.first_day AND past.equipment_id = f.equipment_id
 AND past.plant_name = scope.plant_name
WHERE has_inspector
