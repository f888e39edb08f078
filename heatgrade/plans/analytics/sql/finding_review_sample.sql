-- uses: graded_findings
SELECT step_id, plant_id, criticality,
       row_number() OVER (stratum ORDER BY sha256('review-1:' || step_id))::INT AS draw_no,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM graded_findings
WINDOW stratum AS (PARTITION BY plant_id, criticality)
QUALIFY draw_no <= 25
