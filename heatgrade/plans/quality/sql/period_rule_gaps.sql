SELECT plant_id, first::DATE AS month,
       count(*) FILTER (date_trunc('month', started_at) = first) AS whole_days,
       count(*) FILTER (started_at BETWEEN first AND first + INTERVAL 1 MONTH)
           AS through_next_midnight,
       count(*) FILTER (started_at BETWEEN first AND last_day(first)) AS to_last_midnight
FROM inspection i JOIN equipment e ON e.id = i.equipment_id,
     generate_series(DATE '2025-12-01', DATE '2026-05-01', INTERVAL 1 MONTH) months(first)
WHERE NOT i.is_deleted AND started_at IS NOT NULL AND plant_id IS NOT NULL
GROUP BY plant_id, first
