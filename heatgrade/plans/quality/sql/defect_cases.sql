-- uses: open_defects
WITH RECURSIVE pictured AS (
    SELECT DISTINCT defect_id, image_id
    FROM inspection_step s, unnest(s.image_ids) AS images(image_id)
    WHERE NOT s.is_deleted AND defect_id IN (SELECT id FROM open_defects)
      AND image_id IN (SELECT id FROM inspection_image WHERE NOT is_deleted)
), links (a, b) AS (
    SELECT x.id, y.id FROM open_defects x JOIN open_defects y USING (equipment_id, unit_name)
    UNION ALL
    SELECT x.defect_id, y.defect_id FROM pictured x JOIN pictured y USING (image_id)
), reach (defect_id, other) AS (
    SELECT id, id FROM open_defects
    UNION
    SELECT defect_id, b FROM reach JOIN links ON a = other
)
SELECT defect_id, min(other) AS case_id, count(*) AS case_size FROM reach GROUP BY defect_id
