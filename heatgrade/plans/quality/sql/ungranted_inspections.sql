SELECT inspector_id, plant_id, count(*) AS inspections,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM inspection i
JOIN inspector who ON who.id = i.inspector_id
JOIN equipment e ON e.id = i.equipment_id
WHERE NOT i.is_deleted AND plant_id IS NOT NULL AND list_contains(plant_ids, plant_id) IS NOT TRUE
GROUP BY ALL
