-- uses: graded_findings, supervisor_scope, step_image_keys
SELECT plant_name,
       row_number() OVER (
           PARTITION BY plant_name
           ORDER BY criticality_numeric, is_panel, full_equipment_name, defect_type_name,
                    unit_name, step_id) AS row_no,
       step_id, full_equipment_name, defect_type_name, unit_name, visual_image_ids,
       thermal_image_ids, is_sticker_present, sticker_name, t_sticker, is_test_ready,
       t_environment, t_similar_unit, t_observed, t_max, t_excess, measured_current,
       nominal_current, load_factor, t_observed_excess, equipment_type_name, is_panel, full_name,
       t_sticker_min, load_factor_range, t_observed_excess_100, t_observed_excess_50,
       t_observed_excess_medium_fallback, criticality_sticker_numeric, criticality_load_numeric,
       t_sticker_excess, t_thermal_excess, t_over_max_excess, criticality_numeric, criticality,
       criticality_numeric AS criticality_sort
FROM graded_findings
JOIN supervisor_scope USING (plant_id)
LEFT JOIN step_image_keys USING (step_id)
WHERE criticality_numeric < 3
  AND inspected_at BETWEEN '2026-02-01 00:00:00' AND '2026-05-01 00:00:00'
