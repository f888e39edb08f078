-- uses: live_control_points
WITH lives AS (
    SELECT control_point_id,
           (epoch_us(r.installed_at) - epoch_us(max(p.installed_at))) / 86400e6 AS life
    FROM sticker_installation r JOIN sticker_installation p USING (control_point_id)
    WHERE r.kind = 'REPLACEMENT' AND p.kind IN ('INSTALLATION', 'REPLACEMENT')
      AND p.installed_at < r.installed_at
    GROUP BY control_point_id, r.installed_at
)
SELECT equipment_type_name, count(*) AS replacements, avg(life) AS mean_days,
       median(life) AS median_days
FROM lives JOIN live_control_points USING (control_point_id)
GROUP BY equipment_type_name
