-- uses: folder_visits
SELECT plant_name,
       row_number() OVER (PARTITION BY plant_name ORDER BY facility_name, full_folder_name)
           AS row_no,
       facility_name, full_folder_name,
       sum(total_point_count)::BIGINT AS total_point_count,
       sum(total_sticker_count)::BIGINT AS total_sticker_count,
       row_number() OVER (PARTITION BY plant_name, facility_name ORDER BY full_folder_name) = 1
           AS starts_facility
FROM folder_visits
WHERE NOT is_container AND started_at BETWEEN '2026-02-01 00:00:00' AND '2026-04-30 00:00:00'
GROUP BY plant_name, facility_name, full_folder_name
