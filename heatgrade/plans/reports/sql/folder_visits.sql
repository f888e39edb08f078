-- Every inspection at a named plant, with the folder that its equipment is summed under.
SELECT p.name AS plant_name, e.facility_name, e.id AS equipment_id, e.is_container,
       e.equipment_path.replace(' > ' || e.name, '').replace(' >', ' -') AS full_folder_name,
       e.total_point_count, e.total_sticker_count, i.started_at, i.is_deleted
FROM plant p
JOIN equipment e ON e.plant_id = p.id
JOIN inspection i ON i.equipment_id = e.id
WHERE p.name IS NOT NULL
