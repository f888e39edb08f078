WITH visits AS (
    SELECT plant_id, i.* FROM inspection i JOIN equipment e ON e.id = i.equipment_id
), steps AS (
    SELECT plant_id, s.* FROM inspection_step s JOIN visits v ON v.id = s.inspection_id
), stickers AS (
    SELECT plant_id, inspector_id
    FROM sticker_installation
    JOIN (SELECT plant_id, unnest(control_points).id AS control_point_id FROM equipment)
         USING (control_point_id)
), crews AS (
    SELECT plant_id, c.inspector_id FROM work_log_inspector c JOIN work_log w ON w.id = work_log_id
), held (table_name, plant_id) AS (
    SELECT 'plant', id FROM plant
    UNION ALL SELECT 'equipment', plant_id FROM equipment
    UNION ALL SELECT 'work_log', plant_id FROM work_log
    UNION ALL SELECT 'inspection', plant_id FROM visits
    UNION ALL SELECT 'inspection_step', plant_id FROM steps
    UNION ALL SELECT 'sticker_installation', plant_id FROM stickers
    UNION ALL SELECT 'work_log_inspector', plant_id FROM crews
    UNION ALL
    SELECT 'equipment_defect', plant_id
    FROM equipment_defect JOIN (
        SELECT plant_id, d.id FROM equipment_defect d JOIN equipment e ON e.id = d.equipment_id
        UNION SELECT plant_id, defect_id FROM steps) USING (id)
    UNION ALL
    SELECT 'defect_type', plant_id
    FROM defect_type JOIN (SELECT DISTINCT plant_id, defect_type_id AS id FROM steps) USING (id)
    UNION ALL
    SELECT 'inspection_image', plant_id
    FROM inspection_image
    JOIN (SELECT DISTINCT plant_id, unnest(image_ids) AS id FROM steps) USING (id)
    UNION ALL
    SELECT 'inspector', plant_id
    FROM inspector JOIN (
        SELECT plant_id, inspector_id AS id FROM visits
        UNION SELECT plant_id, inspector_id FROM work_log
        UNION FROM stickers UNION FROM crews) USING (id)
), names (table_name) AS (
    VALUES ('plant'), ('equipment'), ('work_log'), ('inspection'), ('inspection_step'),
           ('sticker_installation'), ('work_log_inspector'), ('equipment_defect'), ('defect_type'),
           ('inspection_image'), ('inspector')
)
SELECT plant.id AS plant_id, names.table_name, count(held.plant_id) AS row_count
FROM plant CROSS JOIN names
LEFT JOIN held ON held.plant_id = plant.id AND held.table_name = names.table_name
GROUP BY ALL
