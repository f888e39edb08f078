-- uses: live_control_points
SELECT e.id AS equipment_id, plant_id, total_point_count AS stored_points,
       coalesce(sum(point_count), 0)::BIGINT AS live_points,
       coalesce(total_point_count, 0) - live_points AS difference
FROM equipment e LEFT JOIN live_control_points p ON p.equipment_id = e.id
GROUP BY e.id, plant_id, total_point_count
HAVING difference <> 0
