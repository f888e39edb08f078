SELECT point.id AS control_point_id, point.point_count, e.id AS equipment_id, e.equipment_type_name
FROM equipment e, unnest(e.control_points) AS points(point)
WHERE NOT point.is_deleted
