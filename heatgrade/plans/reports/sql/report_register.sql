-- uses: supervisor_scope, graded_findings, duplicate_defects, inspection_shift_match
-- uses: live_control_points, work_control
WITH issues (report, document_number, period_start, period_end, has_camera) AS (
    VALUES ('graded_protocol', '3/26', DATE '2026-03-01', DATE '2026-03-31', true),
           ('graded_protocol', '4/26', '2026-04-01', '2026-04-30', true),
           ('history_protocol', '3/26', '2026-03-01', '2026-03-31', true),
           ('express_protocol', '3/26', '2026-03-17', '2026-03-17', true),
           ('duplicates_report', '3/26', '2026-03-01', '2026-03-31', false),
           ('service_act', '3/26', '2026-03-01', '2026-03-31', false)
), work (equipment_id, done_at) AS (
    SELECT equipment_id, started_at FROM inspection WHERE NOT is_deleted AND status = 'COMPLETED'
    UNION ALL
    SELECT equipment_id, installed_at
    FROM sticker_installation JOIN live_control_points USING (control_point_id)
    WHERE if(kind = 'INSTALLATION', count, 0) IS NOT NULL
), lines (report, plant_id, line, done_at, with_next_midnight) AS (
    SELECT 'graded_protocol', plant_id, [step_id], inspected_at, true
    FROM graded_findings WHERE criticality_numeric < 3
    UNION ALL
    SELECT 'duplicates_report', plant_id, [step_id], inspected_at, true
    FROM graded_findings SEMI JOIN duplicate_defects USING (defect_id)
    UNION ALL
    SELECT unnest(['history_protocol', 'express_protocol']), plant_id, [step_id, work_log_id],
           f.inspected_at, false
    FROM graded_findings f JOIN inspection_shift_match USING (inspection_id) WHERE has_inspector
    UNION ALL
    SELECT 'service_act', plant_id, [id], done_at, false
    FROM work JOIN equipment ON id = equipment_id
)
SELECT report, name AS plant_name, document_number,
       (SELECT min(id) FROM inspector) AS requester_id, period_start, period_end,
       if(has_camera, 'TC-7', NULL) AS camera_type, if(has_camera, '0042', NULL) AS camera_serial,
       if(has_camera, 'V-15/25', NULL) AS certificate,
       if(has_camera, DATE '2026-12-03', NULL) AS certificate_valid_until,
       if(name IN (SELECT plant_name FROM supervisor_scope), 'PUBLISHED', 'REFUSED') AS status,
       CASE WHEN name IN (SELECT plant_name FROM supervisor_scope) THEN (
           SELECT count(DISTINCT line)
           FROM lines JOIN supervisor_scope scope USING (plant_id)
           WHERE lines.report = issues.report AND scope.plant_name = name
             AND (done_at::DATE BETWEEN period_start AND period_end
                  OR with_next_midnight AND done_at = period_end + 1)) END AS data_rows
FROM issues, (SELECT DISTINCT name FROM plant WHERE name IS NOT NULL)
UNION ALL
SELECT 'work_control', NULL, '3/26', (SELECT min(id) FROM inspector), DATE '2026-03-01',
       DATE '2026-03-31', NULL, NULL, NULL, NULL, 'PUBLISHED', count(*)
FROM work_control WHERE month(day) = 3
