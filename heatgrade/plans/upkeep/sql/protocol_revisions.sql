-- uses: graded_findings
WITH severe AS (
    SELECT *, date_trunc('month', inspected_at)::DATE AS month,
           CASE WHEN greatest(synced_at, inspection_synced_at) < '2026-03-01' THEN 1
                WHEN greatest(synced_at, inspection_synced_at) < '2026-04-01' THEN 2
                WHEN greatest(synced_at, inspection_synced_at) < '2026-05-01' THEN 3
                ELSE 4 END AS first_run
    FROM graded_findings
    WHERE criticality_numeric < 3 AND plant_id IS NOT NULL AND inspected_at IS NOT NULL
), revisions AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, month ORDER BY run_no)::INT AS revision
    FROM (SELECT DISTINCT plant_id, month, first_run AS run_no FROM severe)
), numbered AS (
    SELECT plant_id, month, revision, run_no, step_id, criticality,
           row_number() OVER (
               PARTITION BY plant_id, month, revision
               ORDER BY criticality_numeric, is_panel, full_equipment_name, defect_type_name,
                        unit_name, step_id) AS row_no
    FROM severe JOIN revisions USING (plant_id, month)
    WHERE first_run <= run_no
)
SELECT plant_id, month, revision, run_no, step_id, row_no,
       lag(row_no) OVER (PARTITION BY step_id ORDER BY revision) AS previous_row_no, criticality
FROM numbered
