-- uses: duplicate_defects
SELECT defect_id,
       first_value(defect_id) OVER (same_unit ORDER BY detected_at, defect_id) AS survivor_id,
       defect_id <> survivor_id AS is_deleted, steps AS steps_before,
       if(is_deleted, 0, sum(steps) OVER same_unit)::BIGINT AS steps_after
FROM (SELECT *, (SELECT count(*) FROM inspection_step s WHERE s.defect_id = d.defect_id) AS steps
      FROM duplicate_defects d)
WINDOW same_unit AS (PARTITION BY equipment_id, unit_name)
