SELECT i.id AS inspection_id, w.id AS work_log_id, i.inspector_id, i.started_at AS inspected_at,
       count(w.id) OVER (PARTITION BY i.id) AS matching_shifts
FROM inspection i
LEFT JOIN work_log w
  ON w.inspector_id = i.inspector_id
 AND w.started_at <= i.started_at AND i.started_at < w.completed_at
WHERE NOT i.is_deleted
