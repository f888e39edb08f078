WITH daily AS (
    SELECT p.id AS plant_id, today::DATE AS day, count(w.id) AS shifts,
           sum(greatest(epoch_us(completed_at) - epoch_us(started_at), 0)) / 3.6e9 AS work_hours
    FROM (SELECT id, unnest(generate_series(DATE '2026-02-01', DATE '2026-04-30', INTERVAL 1 DAY))
                     AS today
          FROM plant WHERE NOT is_deleted) p
    LEFT JOIN work_log w ON w.plant_id = p.id AND w.started_at::DATE = today
    GROUP BY p.id, today
)
SELECT *, (day - (SELECT coalesce(max(o.day), DATE '2026-01-31') FROM daily o
                  WHERE o.plant_id = d.plant_id AND o.day <= d.day AND o.shifts > 0))::INT
          AS idle_days
FROM daily d
