-- uses: graded_protocol, finding_details, finding_verdicts
SELECT plant_name, full_equipment_name, defect_type_name, unit_name, step_id,
       p.criticality || '_' || is_panel AS section, d.* EXCLUDE (step_id), verdict, excess,
       list_concat(visual_image_ids, thermal_image_ids) AS image_keys, row_no,
       section IS DISTINCT FROM lag(section) OVER (PARTITION BY plant_name ORDER BY row_no)
           AS starts_section
FROM graded_protocol p JOIN finding_details d USING (step_id) JOIN finding_verdicts USING (step_id)
