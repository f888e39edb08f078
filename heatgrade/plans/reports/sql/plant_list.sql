SELECT i.id AS inspector_id, row_number() OVER (PARTITION BY i.id ORDER BY p.name) AS row_no, p.name
FROM inspector i JOIN plant p ON list_contains(i.plant_ids, p.id) AND NOT p.is_deleted
