SELECT plant_name, facility_name,
       row_number() OVER (PARTITION BY plant_name, facility_name ORDER BY name) AS row_no, name
FROM (SELECT plant_name, facility_name, equipment_path AS name
      FROM equipment WHERE is_container AND NOT is_deleted AND equipment_depth <= 2
      UNION ALL
      SELECT DISTINCT plant_name, facility_name, '-= ВСЕ =-' FROM equipment)
WHERE plant_name IS NOT NULL AND facility_name IS NOT NULL
