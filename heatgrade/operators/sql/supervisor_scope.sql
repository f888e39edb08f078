-- uses: access_scope
SELECT plant_name, unnest(plant_ids) AS plant_id
FROM access_scope
WHERE inspector_id = (SELECT min(id) FROM inspector)
