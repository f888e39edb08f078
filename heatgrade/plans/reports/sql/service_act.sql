-- uses: supervisor_scope, live_control_points
WITH delivered AS (
    SELECT equipment_id, started_at::DATE AS day,
           (SELECT count(*) FROM inspection_step s
            WHERE s.inspection_id = i.id AND NOT s.is_deleted) AS readings
    FROM inspection i
    WHERE NOT is_deleted AND status = 'COMPLETED'
    UNION ALL BY NAME
    SELECT equipment_id, installed_at::DATE AS day, if(kind = 'INSTALLATION', count, 0) AS stickers
    FROM sticker_installation JOIN live_control_points USING (control_point_id)
)
SELECT equipment_id, e.plant_name,
       replace(facility_name || ' > ' || e.equipment_path, ' > ', ' ') AS equipment_path,
       sum(readings)::BIGINT AS inspection, sum(stickers)::BIGINT AS montage
FROM delivered
JOIN equipment e ON e.id = equipment_id
SEMI JOIN supervisor_scope USING (plant_id)
WHERE day BETWEEN '2026-02-01' AND '2026-04-30' AND coalesce(readings, stickers) IS NOT NULL
GROUP BY ALL
