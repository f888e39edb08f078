-- uses: graded_findings, step_image_keys
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, step_id, plant_id, inspected_at,
       full_equipment_name, unit_name, t_sticker, t_observed, thermal_image_ids
FROM graded_findings LEFT JOIN step_image_keys USING (step_id)
