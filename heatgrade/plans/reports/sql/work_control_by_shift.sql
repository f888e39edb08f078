-- uses: shift_crews, live_control_points
WITH completed AS (
    SELECT inspector_id, equipment_id, started_at::DATE AS day
    FROM inspection WHERE NOT is_deleted AND status = 'COMPLETED'
)
SELECT w.started_at::DATE AS day, w.started_at, w.id AS work_log_id,
       leader.full_name AS full_name_major, p.name AS plant_name, crew.full_names_minor,
       (SELECT sum(if(kind = 'INSTALLATION', count, 0))::BIGINT
        FROM sticker_installation s
        JOIN live_control_points USING (control_point_id)
        JOIN inspector namesake ON namesake.id = s.inspector_id
        WHERE namesake.full_name = leader.full_name AND s.installed_at::DATE = w.started_at::DATE)
           AS montage,
       crew.work_hours, w.installation_percentage AS work_percentage,
       (SELECT coalesce(sum(point_count), 0)::BIGINT
        FROM completed c JOIN live_control_points USING (equipment_id)
        WHERE c.inspector_id = leader.id AND c.day = w.started_at::DATE) AS control_points,
       (SELECT count(*) FROM completed c
        WHERE c.inspector_id = leader.id AND c.day = w.started_at::DATE) AS completed_inspections
FROM work_log w
JOIN inspector leader ON leader.id = w.inspector_id
JOIN plant p ON p.id = w.plant_id
JOIN shift_crews crew ON crew.work_log_id = w.id
WHERE w.started_at::DATE BETWEEN '2026-02-01' AND '2026-04-30'
