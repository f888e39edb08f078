SELECT p.id AS plant_id, p.name AS plant_name, p.is_deleted AS plant_is_deleted,
       facility.id AS facility_id, facility.name, facility.is_deleted
FROM plant p, unnest(p.facilities) AS facilities(facility)
