SELECT d.id AS defect_id, equipment_id, unit_name, p.id AS previous_defect_id,
       (epoch_us(d.detected_at) - epoch_us(p.resolved_at)) / 86400e6 AS gap_days
FROM equipment_defect d JOIN equipment_defect p USING (equipment_id, unit_name)
WHERE NOT d.is_deleted AND NOT p.is_deleted
  AND p.detected_at < d.detected_at AND p.resolved_at <= d.detected_at
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY p.resolved_at DESC, p.id DESC) = 1
    AND gap_days <= 30
