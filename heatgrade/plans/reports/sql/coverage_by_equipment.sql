-- uses: folder_visits
SELECT plant_name,
       row_number() OVER (PARTITION BY plant_name ORDER BY facility_name, full_folder_name)
           AS row_no,
       facility_name, full_folder_name,
       sum(total_point_count)::BIGINT AS total_point_count,
       sum(total_sticker_count)::BIGINT AS total_sticker_count
FROM (SELECT DISTINCT * EXCLUDE (started_at)
      FROM folder_visits
      WHERE NOT is_container AND NOT is_deleted
        AND started_at::DATE BETWEEN '2026-02-01' AND '2026-04-30')
GROUP BY plant_name, facility_name, full_folder_name
