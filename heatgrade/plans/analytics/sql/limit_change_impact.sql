-- uses: graded_findings
-- Only the rules that hold a rise against t_excess gain 5 degrees of margin.
WITH proposed AS (
    SELECT *, margin[1] + if(rule IN ('LOW', 'MEDIUM'), 0, 5) * margin[2] AS new_margin
    FROM graded_findings
)
SELECT step_id, plant_id, defect_type_id, criticality_numeric AS old_grade,
       least(if(t_sticker_min >= t_max - 5, 2, 3),
             CASE WHEN rule IN ('LOW', 'ALONE') THEN if(new_margin > 0, 1, 3)
                  WHEN rule <> 'MEDIUM' AND new_margin > 30 * margin[2] THEN 1
                  ELSE if(new_margin >= 0, 2, 3) END) AS new_grade,
       t_over_max_excess AS old_excess,
       greatest(t_sticker_min - (t_max - 5), new_margin / margin[2], 0) AS new_excess
FROM proposed
WHERE new_grade <> old_grade
