-- uses: graded_findings
WITH present AS (
    SELECT DISTINCT plant_id, date_trunc('month', inspected_at)::DATE AS month, defect_id
    FROM graded_findings
    WHERE criticality_numeric < 3 AND plant_id IS NOT NULL AND inspected_at IS NOT NULL
), earlier AS (
    SELECT plant_id, (month + INTERVAL 1 MONTH)::DATE AS month, defect_id FROM present
)
SELECT plant_id, month, count(*) - count(earlier.defect_id) AS new_defects,
       count(*) FILTER (present.defect_id = earlier.defect_id) AS continuing,
       count(*) - count(present.defect_id) AS dropped
FROM present FULL JOIN earlier USING (plant_id, month, defect_id)
GROUP BY ALL
