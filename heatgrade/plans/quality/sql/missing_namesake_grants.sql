SELECT i.id AS inspector_id, p.name AS plant_name,
       list(p.id ORDER BY p.id) FILTER (NOT list_contains(i.plant_ids, p.id)) AS missing_plant_ids
FROM inspector i, plant p
WHERE p.name IS NOT NULL
GROUP BY i.id, p.name
HAVING len(missing_plant_ids) < count(*)
