-- uses: graded_protocol, coverage_by_visit, inspection_dates
WITH marked AS (
    SELECT *,
           row_no = min(row_no) OVER (PARTITION BY plant_name, lower(equipment_type_name))
               AS new_type,
           row_no = min(row_no) OVER (PARTITION BY plant_name, lower(full_name)) AS new_name
    FROM graded_protocol
), contents AS (
    SELECT plant_name, count(*) AS findings, count(*) FILTER (is_sticker_present) AS with_sticker,
           list(equipment_type_name ORDER BY row_no) FILTER (new_type) AS equipment_types,
           coalesce(
               string_agg(full_name, ', ' ORDER BY row_no) FILTER (new_name AND full_name <> ''),
               '') AS inspectors
    FROM marked GROUP BY plant_name
), covered AS (
    SELECT plant_name, sum(coalesce(total_point_count, 0)) AS points,
           sum(coalesce(total_sticker_count, 0)) AS stickers
    FROM coverage_by_visit SEMI JOIN contents USING (plant_name) GROUP BY plant_name
), dated AS (
    SELECT plant_name, string_agg(inspection_date::VARCHAR, ', ' ORDER BY row_no) AS dates
    FROM inspection_dates GROUP BY plant_name
)
SELECT plant_name, equipment_types, inspectors,
       coalesce(points, findings)::BIGINT AS total_points,
       coalesce(stickers, with_sticker)::BIGINT AS total_stickers,
       coalesce(dates, '2026-02-01 — 2026-04-30') AS dates_text
FROM (SELECT DISTINCT plant_name FROM supervisor_scope)
LEFT JOIN contents USING (plant_name)
LEFT JOIN covered USING (plant_name)
LEFT JOIN dated USING (plant_name)
