-- uses: loaded_steps
SELECT s.*, i.equipment_id, i.inspector_id, i.status, i.started_at AS inspected_at,
       i.synced_at AS inspection_synced_at
FROM loaded_steps s JOIN inspection i ON i.id = s.inspection_id AND NOT i.is_deleted
