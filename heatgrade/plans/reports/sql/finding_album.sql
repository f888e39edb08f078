-- uses: graded_findings, step_image_keys
SELECT step_id,
       if(image_key IS NULL, 0,
          row_number() OVER (PARTITION BY step_id ORDER BY image_type DESC, image_key))::INT
           AS image_no,
       image_type, image_key, image_key IS NULL AS no_images
FROM graded_findings
LEFT JOIN (
    SELECT step_id, 'VISUAL' AS image_type, unnest(visual_image_ids) AS image_key
    FROM step_image_keys
    UNION ALL
    SELECT step_id, 'THERMAL', unnest(thermal_image_ids) FROM step_image_keys
) USING (step_id)
