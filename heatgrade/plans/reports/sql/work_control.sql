-- uses: work_control_by_shift
SELECT day, list(COLUMNS(* EXCLUDE (day, started_at, work_log_id)) ORDER BY started_at, work_log_id)
FROM work_control_by_shift
GROUP BY day
