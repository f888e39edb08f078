-- uses: graded_findings, supervisor_scope, facility_list, equipment_list
-- uses: history_protocol, duplicates_report
WITH sites AS (
    SELECT DISTINCT plant_name, name AS facility
    FROM facility_list SEMI JOIN supervisor_scope USING (plant_name) WHERE name IS NOT NULL
), areas AS (
    SELECT plant_name, facility, '-= ВСЕ =-' AS folder FROM sites
    UNION
    SELECT plant_name, facility, name
    FROM sites JOIN equipment_list USING (plant_name)
    WHERE facility_name = facility AND name IS NOT NULL
), requests AS (
    SELECT unnest(['history_protocol', 'duplicates_report']) AS report, plant_name, facility,
           folder, NULL::BOOLEAN AS include_developing
    FROM areas
    UNION
    SELECT 'graded_protocol', plant_name, NULL, NULL, unnest([false, true]) FROM supervisor_scope
), whole_plants AS (
    SELECT 'history_protocol' AS report, plant_name, row_no AS place, step_id, work_log_id
    FROM history_protocol
    UNION ALL
    SELECT 'duplicates_report', plant_name, row_no, step_id, NULL FROM duplicates_report
    UNION ALL
    SELECT 'graded_protocol', plant_name,
           row_number() OVER (ORDER BY criticality_numeric, is_panel, full_equipment_name,
                                       defect_type_name, unit_name, step_id), step_id, NULL
    FROM graded_findings JOIN supervisor_scope USING (plant_id)
    WHERE inspected_at BETWEEN '2026-02-01 00:00:00' AND '2026-05-01 00:00:00'
), taken AS (
    SELECT requests.*, place, step_id, work_log_id
    FROM requests
    JOIN whole_plants USING (report, plant_name)
    JOIN graded_findings USING (step_id)
    WHERE CASE WHEN report = 'graded_protocol' THEN include_developing OR criticality_numeric < 3
               ELSE facility IN ('-= ВСЕ =-', facility_name)
                    AND (folder = '-= ВСЕ =-'
                         -- A backslash that escapes nothing stands for itself.
                         OR equipment_path LIKE folder
                            || if(regexp_full_match(folder, '(?s)(\\.|[^\\])*'), '%', '\%')
                            ESCAPE '\') END
)
SELECT report, plant_name, facility, folder, include_developing,
       row_number() OVER (
           PARTITION BY report, plant_name, facility, folder, include_developing ORDER BY place)
           AS row_no,
       step_id, work_log_id
FROM taken
UNION ALL
SELECT *, 0, NULL, NULL
FROM (FROM requests EXCEPT SELECT * EXCLUDE (place, step_id, work_log_id) FROM taken)
