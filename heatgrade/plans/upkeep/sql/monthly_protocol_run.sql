-- uses: graded_findings
SELECT plant_id, date_trunc('month', inspected_at)::DATE AS month,
       count(*) FILTER (criticality_numeric = 1) AS critical,
       count(*) FILTER (criticality_numeric = 2) AS emergency,
       count(*) FILTER (criticality_numeric = 3) AS developing,
       max(t_over_max_excess) AS worst_excess
FROM graded_findings
WHERE plant_id IS NOT NULL AND inspected_at IS NOT NULL
GROUP BY ALL
