-- uses: supervisor_scope
WITH offered AS (
    SELECT unnest([f.name FOR f IN facilities IF NOT f.is_deleted]) AS name
    FROM plant
    WHERE NOT is_deleted
      AND list_contains((SELECT plant_ids FROM inspector ORDER BY id LIMIT 1), id)
), requests AS (
    SELECT *, facility IS NULL OR EXISTS (FROM offered WHERE name = facility) AS is_allowed
    FROM (VALUES (1, NULL), (2, 'Главный корпус'), (3, 'главный корпус'))
         asked(request_no, facility)
), counted (result, label, equipment_id) AS (
    SELECT 'visits', started_at::DATE::VARCHAR, equipment_id
    FROM inspection WHERE NOT is_deleted AND started_at::DATE BETWEEN '2026-02-01' AND '2026-04-30'
    UNION ALL
    SELECT 'defects', status, equipment_id FROM equipment_defect WHERE NOT is_deleted
)
SELECT request_no, result, label, count(*) AS total
FROM counted JOIN equipment e ON e.id = equipment_id JOIN supervisor_scope USING (plant_id),
     requests
WHERE is_allowed AND (facility IS NULL OR facility = e.facility_name)
GROUP BY ALL
UNION ALL
SELECT request_no, 'rejected', NULL, NULL FROM requests WHERE NOT is_allowed
