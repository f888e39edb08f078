WITH spans AS (
    SELECT plant_id, detected_at::DATE AS opens,
           if(resolved_at < detected_at, detected_at, resolved_at)::DATE AS closes
    FROM equipment_defect d JOIN equipment e ON e.id = d.equipment_id
    WHERE NOT d.is_deleted AND detected_at IS NOT NULL AND plant_id IS NOT NULL
)
SELECT plant_id, today::DATE AS day, count(*) FILTER (opens = today) AS opened,
       count(*) FILTER (closes = today) AS closed,
       count(*) FILTER (opens <= today AND (closes IS NULL OR closes > today)) AS backlog
FROM spans, generate_series(DATE '2025-12-01', DATE '2026-05-31', INTERVAL 1 DAY) days(today)
GROUP BY plant_id, today
