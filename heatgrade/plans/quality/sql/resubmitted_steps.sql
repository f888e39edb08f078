SELECT unnest(ids[2:]) AS step_id, ids[1] AS kept_step_id, inspection_id, len(ids) AS copies
FROM (SELECT * EXCLUDE (id, synced_at), list(id ORDER BY synced_at, id) AS ids
      FROM inspection_step
      WHERE NOT is_deleted AND inspection_id IS NOT NULL
      GROUP BY ALL)
