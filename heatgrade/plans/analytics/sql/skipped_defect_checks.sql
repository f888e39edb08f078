WITH due AS (
    SELECT d.id AS defect_id, d.equipment_id, i.started_at,
           EXISTS (FROM inspection_step s
                   WHERE s.inspection_id = i.id AND NOT s.is_deleted
                     AND (s.defect_id = d.id OR s.unit_name = d.unit_name)) AS is_checked
    FROM equipment_defect d JOIN inspection i USING (equipment_id)
    WHERE NOT d.is_deleted AND NOT i.is_deleted AND i.status = 'COMPLETED'
      AND d.detected_at < i.started_at AND (d.resolved_at IS NULL OR d.resolved_at > i.started_at)
), dated AS (
    SELECT *, max(started_at) FILTER (is_checked) OVER (PARTITION BY defect_id) AS last_checked_at
    FROM due
)
SELECT defect_id, equipment_id, count(*) AS due_visits,
       count(*) FILTER (NOT is_checked) AS skipped_visits, last_checked_at,
       count(*) FILTER (NOT is_checked AND coalesce(started_at > last_checked_at, true))
           AS skipped_since
FROM dated
GROUP BY ALL
HAVING skipped_visits > 0
