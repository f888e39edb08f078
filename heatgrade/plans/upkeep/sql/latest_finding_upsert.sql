-- uses: graded_findings
SELECT defect_id, step_id, started_at, criticality, t_over_max_excess,
       CASE WHEN greatest(synced_at, inspection_synced_at) < '2026-03-01' THEN 1
            WHEN greatest(synced_at, inspection_synced_at) < '2026-04-01' THEN 2
            ELSE 3 END AS batch_no,
       count(*) OVER (PARTITION BY defect_id) AS findings
FROM graded_findings
WHERE started_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY started_at DESC, step_id DESC) = 1
