-- uses: supervisor_scope, service_act
WITH totals AS (
    SELECT scope.plant_name, count(line.equipment_id) AS line_count,
           coalesce(sum(line.inspection), 0)::BIGINT AS total_inspection,
           coalesce(sum(line.montage), 0)::BIGINT AS total_montage,
           if(scope.plant_name IN (SELECT plant_name FROM plant_reference), scope.plant_name,
              'Default') AS record_name
    FROM supervisor_scope scope
    LEFT JOIN equipment e USING (plant_id)
    LEFT JOIN service_act line ON line.equipment_id = e.id
    GROUP BY scope.plant_name
)
SELECT totals.plant_name, service_type, '17/26' AS act_number, '41/26' AS protocol_number,
       DATE '2026-02-01' AS period_start, DATE '2026-04-30' AS period_end,
       if(service_type = 'Осмотр', NULL, r.montage.montage_name) AS montage_name,
       if(service_type = 'Осмотр', NULL, r.montage.montage_result) AS montage_result,
       if(service_type = 'Монтаж', NULL, r.inspection.inspection_name) AS inspection_name,
       if(service_type = 'Монтаж', NULL, r.inspection.inspection_result) AS inspection_result,
       coalesce([s.position FOR s IN signatories], []) AS positions,
       coalesce([s.full_name FOR s IN signatories], []) AS full_names,
       line_count, total_inspection, total_montage
FROM totals LEFT JOIN plant_reference r ON r.plant_name = record_name,
     (VALUES ('Все'), ('Монтаж'), ('Осмотр')) services(service_type)
