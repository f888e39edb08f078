-- uses: supervisor_scope
SELECT plant_id, status, count(*) AS inspections, count(DISTINCT e.id) AS equipment_count,
       max(started_at) AS last_started_at
FROM inspection i JOIN equipment e ON e.id = i.equipment_id JOIN supervisor_scope USING (plant_id)
WHERE NOT i.is_deleted AND started_at::DATE BETWEEN '2026-02-01' AND '2026-04-30'
  AND status IS DISTINCT FROM 'x'' OR ''1''=''1'
GROUP BY ALL
