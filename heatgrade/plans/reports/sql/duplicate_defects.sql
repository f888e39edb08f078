-- uses: open_defects
SELECT id AS defect_id, equipment_id, unit_name, detected_at,
       count(*) OVER (PARTITION BY equipment_id, unit_name) AS group_size
FROM open_defects
WHERE equipment_id IS NOT NULL AND unit_name IS NOT NULL
QUALIFY group_size > 1
