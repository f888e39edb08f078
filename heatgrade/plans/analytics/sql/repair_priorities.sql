-- uses: graded_findings
WITH latest AS (
    SELECT *, greatest((2000 * margin[1] + margin[2]) // (2 * margin[2]) / 1000,
                       round(t_sticker_excess, 3)) AS rounded_excess
    FROM graded_findings
    WHERE defect_status = 'DETECTED' AND started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY started_at DESC, step_id DESC) = 1
)
SELECT plant_id,
       row_number() OVER (
           PARTITION BY plant_id ORDER BY criticality_numeric, rounded_excess DESC, defect_id
       )::INT AS priority,
       defect_id, step_id, full_equipment_name, unit_name, criticality, t_over_max_excess
FROM latest
WHERE criticality_numeric < 3 AND plant_id IS NOT NULL
QUALIFY priority <= 20
