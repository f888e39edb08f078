WITH all_rows (table_name, whole_row, is_deleted) AS (
    SELECT 'plant', to_json(t), is_deleted FROM plant t
    UNION ALL SELECT 'plant_reference', to_json(t), NULL FROM plant_reference t
    UNION ALL SELECT 'defect_type', to_json(t), NULL FROM defect_type t
    UNION ALL SELECT 'inspector', to_json(t), is_deleted FROM inspector t
    UNION ALL SELECT 'equipment', to_json(t), is_deleted FROM equipment t
    UNION ALL SELECT 'inspection', to_json(t), is_deleted FROM inspection t
    UNION ALL SELECT 'inspection_step', to_json(t), is_deleted FROM inspection_step t
    UNION ALL SELECT 'equipment_defect', to_json(t), is_deleted FROM equipment_defect t
    UNION ALL SELECT 'inspection_image', to_json(t), is_deleted FROM inspection_image t
    UNION ALL SELECT 'sticker_installation', to_json(t), NULL FROM sticker_installation t
    UNION ALL SELECT 'work_log', to_json(t), NULL FROM work_log t
    UNION ALL SELECT 'work_log_inspector', to_json(t), NULL FROM work_log_inspector t
), names (table_name, has_flag) AS (
    VALUES ('plant', true), ('plant_reference', false), ('defect_type', false), ('inspector', true),
           ('equipment', true), ('inspection', true), ('inspection_step', true),
           ('equipment_defect', true), ('inspection_image', true), ('sticker_installation', false),
           ('work_log', false), ('work_log_inspector', false)
)
SELECT table_name, count(whole_row) AS row_count,
       if(has_flag, count(whole_row) FILTER (is_deleted), NULL) AS deleted_rows,
       if(has_flag, count(whole_row) - count(is_deleted), NULL) AS unflagged_rows,
       count(whole_row) - count(DISTINCT whole_row) AS repeated_rows
FROM names LEFT JOIN all_rows USING (table_name)
GROUP BY table_name, has_flag
