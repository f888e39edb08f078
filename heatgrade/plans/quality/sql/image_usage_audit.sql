WITH usage AS (
    SELECT m.id, m.is_deleted IS FALSE AS live, count(DISTINCT link.id) AS step_count,
           count(DISTINCT i.equipment_id) AS equipment_count
    FROM inspection_image m
    LEFT JOIN (SELECT id, inspection_id, unnest(image_ids) AS image_id
               FROM inspection_step WHERE NOT is_deleted) link ON link.image_id = m.id
    LEFT JOIN inspection i ON i.id = link.inspection_id
    GROUP BY ALL
)
SELECT id AS image_id,
       CASE WHEN live AND step_count = 0 THEN 'UNUSED'
            WHEN live AND equipment_count > 1 THEN 'REUSED'
            WHEN NOT live AND step_count > 0 THEN 'DELETED_IN_USE' END AS problem,
       step_count, equipment_count
FROM usage
WHERE problem IS NOT NULL
