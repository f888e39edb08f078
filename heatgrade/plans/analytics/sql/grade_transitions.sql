-- uses: graded_findings
WITH moves AS (
    SELECT defect_type_id, lag(criticality_numeric) OVER in_time AS from_grade,
           criticality_numeric AS to_grade,
           epoch_us(started_at) - lag(epoch_us(started_at)) OVER in_time AS gap
    FROM graded_findings
    WHERE started_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY defect_id ORDER BY started_at, step_id)
)
SELECT defect_type_id, from_grade, to_grade, count(*) AS transitions,
       avg(gap) / 86400e6 AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY defect_type_id, from_grade) AS share
FROM moves
WHERE from_grade IS NOT NULL
GROUP BY defect_type_id, from_grade, to_grade
