-- uses: graded_findings
WITH observations AS (
    SELECT defect_id, started_at, min(criticality_numeric) AS grade
    FROM graded_findings WHERE started_at IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY defect_id ORDER BY started_at)
              - row_number() OVER (PARTITION BY defect_id, grade ORDER BY started_at) AS run
    FROM observations
)
SELECT defect_id, min(started_at) AS valid_from,
       lead(min(started_at)) OVER (PARTITION BY defect_id ORDER BY min(started_at)) AS valid_to,
       grade, count(*) AS observations, valid_to IS NULL AS is_current
FROM runs
GROUP BY defect_id, grade, run
