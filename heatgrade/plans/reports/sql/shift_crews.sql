SELECT w.id AS work_log_id, w.inspector_id,
       list_sort(list(DISTINCT who.full_name)) AS full_names_minor,
       list_sort(list(DISTINCT who.position)) AS positions_minor,
       (epoch_us(w.completed_at) - epoch_us(w.started_at)) / 3.6e9 AS work_hours
FROM work_log w
LEFT JOIN (work_log_inspector crew LEFT JOIN inspector who ON who.id = crew.inspector_id)
  ON crew.work_log_id = w.id
GROUP BY ALL
