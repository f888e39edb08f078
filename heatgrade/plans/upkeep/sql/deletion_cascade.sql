-- uses: plant_facilities, open_defects
SELECT * FROM (
    SELECT id AS equipment_id,
           CASE WHEN plant_id IN (SELECT id FROM plant WHERE is_deleted) THEN 'PLANT'
                WHEN facility_id IN (SELECT facility_id FROM plant_facilities WHERE is_deleted)
                    THEN 'FACILITY'
                WHEN EXISTS (FROM equipment f
                             WHERE f.is_deleted AND f.is_container AND f.facility_id = e.facility_id
                               AND starts_with(e.equipment_path, f.equipment_path || ' > '))
                    THEN 'FOLDER' END AS cause,
           (SELECT count(*) FROM open_defects d WHERE d.equipment_id = e.id) AS open_defects
    FROM equipment e
    WHERE NOT is_deleted)
WHERE cause IS NOT NULL
