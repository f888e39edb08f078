WITH pointers (reference, target, id) AS (
    SELECT 'inspection.equipment_id', 'equipment', equipment_id FROM inspection
    UNION ALL SELECT 'inspection.inspector_id', 'inspector', inspector_id::VARCHAR FROM inspection
    UNION ALL SELECT 'inspection_step.inspection_id', 'visit', inspection_id FROM inspection_step
    UNION ALL SELECT 'inspection_step.defect_id', 'defect', defect_id FROM inspection_step
    UNION ALL SELECT 'inspection_step.defect_type_id', 'type', defect_type_id FROM inspection_step
    UNION ALL SELECT 'inspection_step.image_ids', 'image', unnest(image_ids) FROM inspection_step
    UNION ALL SELECT 'equipment_defect.equipment_id', 'equipment', equipment_id
              FROM equipment_defect
    UNION ALL SELECT 'equipment.plant_id', 'plant', plant_id FROM equipment
    UNION ALL SELECT 'sticker_installation.control_point_id', 'point', control_point_id
              FROM sticker_installation
    UNION ALL SELECT 'work_log.inspector_id', 'inspector', inspector_id::VARCHAR FROM work_log
    UNION ALL SELECT 'work_log.plant_id', 'plant', plant_id FROM work_log
    UNION ALL SELECT 'work_log_inspector.work_log_id', 'shift', work_log_id FROM work_log_inspector
), targets (target, id, is_deleted) AS (
    SELECT 'equipment', id, is_deleted FROM equipment
    UNION ALL SELECT 'inspector', id::VARCHAR, is_deleted FROM inspector
    UNION ALL SELECT 'visit', id, is_deleted FROM inspection
    UNION ALL SELECT 'defect', id, is_deleted FROM equipment_defect
    UNION ALL SELECT 'type', id, false FROM defect_type
    UNION ALL SELECT 'image', id, is_deleted FROM inspection_image
    UNION ALL SELECT 'plant', id, is_deleted FROM plant
    UNION ALL SELECT 'point', p.id, p.is_deleted FROM equipment, unnest(control_points) AS points(p)
    UNION ALL SELECT 'shift', id, false FROM work_log
), names AS (
    SELECT unnest([
        'inspection.equipment_id', 'inspection.inspector_id', 'inspection_step.inspection_id',
        'inspection_step.defect_id', 'inspection_step.defect_type_id', 'inspection_step.image_ids',
        'equipment_defect.equipment_id', 'equipment.plant_id',
        'sticker_installation.control_point_id', 'work_log.inspector_id', 'work_log.plant_id',
        'work_log_inspector.work_log_id']) AS reference
)
SELECT reference, count(p.target) AS total_refs, count(p.target) - count(p.id) AS null_refs,
       count(p.id) - count(t.id) AS unknown_refs,
       count(t.id) FILTER (t.is_deleted IS NOT FALSE) AS dead_refs
FROM names
LEFT JOIN pointers p USING (reference)
LEFT JOIN targets t ON t.target = p.target AND t.id = p.id
GROUP BY reference
