-- uses: graded_findings, supervisor_scope, step_image_keys, duplicate_defects
SELECT plant_name,
       row_number() OVER (
           PARTITION BY plant_name
           ORDER BY full_equipment_name, defect_type_name, coalesce(f.unit_name, ' --- '), step_id)
           AS row_no,
       step_id, defect_id, full_equipment_name, defect_type_name, defect_type_short_name,
       coalesce(f.unit_name, ' --- ') AS unit_name, visual_image_ids, thermal_image_ids,
       is_sticker_present, sticker_name, t_sticker, is_test_ready, t_environment, t_similar_unit,
       t_observed, is_attention_required, t_max, t_excess, measured_current, nominal_current,
       t_observed_excess, equipment_type_name, is_panel, full_name AS inspector_name,
       inspected_at AS inspection_date
FROM graded_findings f
JOIN supervisor_scope USING (plant_id)
SEMI JOIN duplicate_defects USING (defect_id)
LEFT JOIN step_image_keys USING (step_id)
WHERE inspected_at BETWEEN '2026-02-01 00:00:00' AND '2026-05-01 00:00:00'
