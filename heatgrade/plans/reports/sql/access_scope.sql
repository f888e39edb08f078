SELECT i.id AS inspector_id, names.plant_name, names.plant_ids
FROM inspector i
JOIN (SELECT name AS plant_name, list(id ORDER BY id) AS plant_ids
      FROM plant WHERE name IS NOT NULL GROUP BY name) names
  ON list_has_all(i.plant_ids, names.plant_ids)
