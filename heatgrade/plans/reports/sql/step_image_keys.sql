SELECT link.step_id,
       list(m.id || '.jpg' ORDER BY m.id || '.jpg') FILTER (m.image_type = 'VISUAL')
           AS visual_image_ids,
       list(m.id || '.jpg' ORDER BY m.id || '.jpg') FILTER (m.image_type = 'THERMAL')
           AS thermal_image_ids
FROM (SELECT id AS step_id, unnest(image_ids) AS image_id FROM inspection_step) link
JOIN inspection_image m ON m.id = link.image_id
WHERE NOT m.is_deleted AND NOT contains(m.original_file_name, 'CCD')
  AND m.image_type IN ('VISUAL', 'THERMAL')
GROUP BY link.step_id
