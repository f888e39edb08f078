-- uses: inspected_steps, live_control_points
WITH billable (equipment_id, done_at, arrived_at, readings, stickers) AS (
    SELECT equipment_id, inspected_at, greatest(synced_at, inspection_synced_at), 1, 0
    FROM inspected_steps
    WHERE status = 'COMPLETED' AND equipment_id IN (SELECT id FROM equipment)
    UNION ALL
    SELECT equipment_id, installed_at, synced_at, 0, coalesce(count, 0)
    FROM sticker_installation JOIN live_control_points USING (control_point_id)
    WHERE kind = 'INSTALLATION'
), timed AS (
    SELECT *, date_trunc('month', done_at)::DATE AS month,
           arrived_at >= month + INTERVAL 1 MONTH AS late
    FROM billable
)
SELECT equipment_id, month,
       sum(if(late, 0, readings))::BIGINT AS inspection_billed,
       sum(if(late, readings, 0))::BIGINT AS inspection_late,
       sum(if(late, 0, stickers))::BIGINT AS montage_billed,
       sum(if(late, stickers, 0))::BIGINT AS montage_late
FROM timed
GROUP BY ALL
HAVING bool_or(late)
