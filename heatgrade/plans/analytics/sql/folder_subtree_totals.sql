-- uses: open_defects
WITH devices AS (
    SELECT *, (SELECT count(*) FROM open_defects d WHERE d.equipment_id = e.id) AS defects
    FROM equipment e WHERE NOT is_deleted AND NOT is_container
)
SELECT f.id AS folder_id, f.equipment_path, count(d.id) AS devices,
       coalesce(sum(d.total_point_count), 0)::BIGINT AS total_point_count,
       coalesce(sum(d.total_sticker_count), 0)::BIGINT AS total_sticker_count,
       coalesce(sum(d.defects), 0)::BIGINT AS open_defects
FROM equipment f
LEFT JOIN devices d
  ON d.facility_id = f.facility_id AND starts_with(d.equipment_path, f.equipment_path || ' > ')
WHERE NOT f.is_deleted AND f.is_container
  AND f.facility_id IS NOT NULL AND f.equipment_path IS NOT NULL
GROUP BY f.id, f.equipment_path
