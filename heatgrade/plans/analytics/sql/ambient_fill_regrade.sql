-- uses: graded_findings, inspected_steps
WITH air AS (
    SELECT facility_id, started_at::DATE AS day, count(*) AS donors,
           list(t_environment ORDER BY t_environment)[(count(*) + 1) // 2] AS filled_ambient
    FROM inspected_steps JOIN equipment e ON e.id = equipment_id
    WHERE t_environment IS NOT NULL
    GROUP BY 1, 2
), filled AS (
    SELECT f.*, donors, filled_ambient, ((t_observed - filled_ambient) * 1000)::HUGEINT AS new_rise,
           if(rule = 'HIGH', rated * rated, 1) AS up, if(rule = 'HIGH', drawn * drawn, 1) AS down
    FROM graded_findings f
    LEFT JOIN air ON air.facility_id = f.facility_id AND air.day = f.started_at::DATE
    WHERE t_observed IS NOT NULL AND t_environment IS NULL
)
SELECT step_id, coalesce(donors, 0) AS donors, filled_ambient, criticality_numeric AS old_grade,
       least(criticality_sticker_numeric,
             CASE WHEN rule = 'MEDIUM' THEN criticality_load_numeric
                  WHEN rule = 'LOW' THEN if(new_rise > 10000, 1, 3)
                  WHEN rule = 'ALONE' THEN if(100 * new_rise > 36 * limit_milli, 1, 3)
                  WHEN new_rise * up > (limit_milli + 30000) * down THEN 1
                  ELSE if(new_rise * up >= limit_milli * down, 2, 3) END) AS new_grade
FROM filled
