-- uses: inspected_steps
WITH evidence AS (
    SELECT * FROM inspected_steps
    WHERE defect_id IS NOT NULL AND started_at IS NOT NULL AND is_resolved IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY started_at DESC, step_id DESC) = 1
), judged AS (
    SELECT d.*, e.started_at,
           CASE WHEN NOT d.is_deleted AND d.status = 'DETECTED' AND e.is_resolved THEN 'CLOSED'
                WHEN NOT d.is_deleted AND d.status = 'RESOLVED' AND NOT e.is_resolved
                     AND e.started_at > d.resolved_at THEN 'REOPENED'
                ELSE 'UNCHANGED' END AS action
    FROM equipment_defect d LEFT JOIN evidence e ON e.defect_id = d.id
)
SELECT id, equipment_id, unit_name,
       CASE action WHEN 'CLOSED' THEN 'RESOLVED' WHEN 'REOPENED' THEN 'DETECTED' ELSE status END
           AS status,
       detected_at,
       CASE action WHEN 'CLOSED' THEN started_at WHEN 'UNCHANGED' THEN resolved_at END
           AS resolved_at,
       is_deleted, action
FROM judged
UNION ALL
SELECT defect_id, equipment_id, unit_name, if(is_resolved, 'RESOLVED', 'DETECTED'), started_at,
       if(is_resolved, started_at, NULL), false, 'INSERTED'
FROM evidence
WHERE defect_id NOT IN (SELECT id FROM equipment_defect)
