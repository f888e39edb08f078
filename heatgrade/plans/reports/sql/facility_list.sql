-- uses: plant_facilities
SELECT plant_name, row_number() OVER (PARTITION BY plant_name ORDER BY name) AS row_no, name
FROM (SELECT plant_name, name FROM plant_facilities WHERE NOT plant_is_deleted AND NOT is_deleted
      UNION ALL
      SELECT DISTINCT name, '-= ВСЕ =-' FROM plant)
WHERE plant_name IS NOT NULL
