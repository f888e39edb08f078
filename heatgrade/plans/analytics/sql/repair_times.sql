SELECT plant_id, if(contains(equipment_type_name, 'двигатель'), 'MOTOR', 'PANEL') AS is_panel,
       count(*) AS repairs, avg(took) AS mean_days, quantile_cont(took, 0.5) AS median_days,
       quantile_cont(took, 0.9) AS p90_days
FROM (SELECT *, (epoch_us(resolved_at) - epoch_us(detected_at)) / 86400e6 AS took
      FROM equipment_defect) d
JOIN equipment e ON e.id = d.equipment_id
WHERE NOT d.is_deleted AND took >= 0
GROUP BY ALL
