-- uses: live_control_points
WITH completed AS (
    SELECT * FROM inspection WHERE NOT is_deleted AND status = 'COMPLETED'
), activity (inspector_id, happened_at, shifts, inspections, points, stickers) AS (
    SELECT inspector_id, started_at, 1, 0, 0, 0 FROM work_log
    UNION ALL
    SELECT inspector_id, started_at, 0, 1, 0, 0 FROM completed
    UNION ALL
    SELECT inspector_id, started_at, 0, 0, point_count, 0
    FROM completed JOIN live_control_points USING (equipment_id)
    UNION ALL
    SELECT inspector_id, installed_at, 0, 0, 0, if(kind = 'INSTALLATION', coalesce(count, 0), 0)
    FROM sticker_installation JOIN live_control_points USING (control_point_id)
)
SELECT inspector_id, happened_at::DATE AS day, sum(shifts)::BIGINT AS shifts,
       sum(inspections)::BIGINT AS completed_inspections, sum(points)::BIGINT AS control_points,
       sum(stickers)::BIGINT AS montage
FROM activity
WHERE happened_at IS NOT NULL AND inspector_id IN (SELECT id FROM inspector)
GROUP BY ALL
