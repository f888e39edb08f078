WITH aged AS (
    SELECT plant_id, resolved_at < '2026-06-01' AS is_repaired,
           (epoch_us(if(is_repaired, resolved_at, TIMESTAMP '2026-06-01')) - epoch_us(detected_at))
               // 86400000000 AS age
    FROM equipment_defect d JOIN equipment e ON e.id = d.equipment_id
    WHERE NOT d.is_deleted AND detected_at < '2026-06-01' AND plant_id IS NOT NULL
      AND (resolved_at IS NULL OR resolved_at >= detected_at)
), steps AS (
    SELECT plant_id, age::INT AS age_days,
           (SELECT count(*) FROM aged o WHERE o.plant_id = a.plant_id AND o.age >= a.age)
               AS at_risk,
           count(*) AS repaired
    FROM aged a WHERE is_repaired GROUP BY plant_id, age
)
SELECT *,
       product(1 - repaired / at_risk) OVER (PARTITION BY plant_id ORDER BY age_days) AS still_open
FROM steps
