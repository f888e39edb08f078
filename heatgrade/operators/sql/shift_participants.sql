SELECT w.id AS work_log_id, people.inspector_id, w.started_at, w.completed_at
FROM (SELECT work_log_id, inspector_id FROM work_log_inspector
      UNION SELECT id, inspector_id FROM work_log) people
JOIN work_log w ON w.id = people.work_log_id
WHERE people.inspector_id IS NOT NULL
