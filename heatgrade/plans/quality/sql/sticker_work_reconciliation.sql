-- uses: live_control_points
WITH installed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, e.plant_id, s.inspector_id, who.full_name, s.count,
           installed_at::DATE AS day, date_trunc('month', installed_at)::DATE AS month
    FROM sticker_installation s
    JOIN live_control_points point USING (control_point_id)
    JOIN equipment e ON e.id = point.equipment_id
    LEFT JOIN inspector who ON who.id = s.inspector_id
    WHERE kind = 'INSTALLATION' AND installed_at IS NOT NULL
), claims AS (
    SELECT w.plant_id, month, row_id, count,
           CASE WHEN w.inspector_id != installed.inspector_id THEN 'namesake'
                WHEN installed.plant_id IS DISTINCT FROM w.plant_id THEN 'elsewhere'
                WHEN row_number() OVER (PARTITION BY row_id, w.plant_id, w.inspector_id) > 1
                    THEN 'repeated'
                ELSE 'first' END AS kind
    FROM work_log w
    JOIN inspector lead ON lead.id = w.inspector_id
    JOIN installed ON installed.full_name = lead.full_name AND day = w.started_at::DATE
), entries AS (
    SELECT plant_id, month, count, true AS is_claim, kind FROM claims
    UNION ALL
    SELECT plant_id, month, count, false,
           if(row_id IN (SELECT row_id FROM claims WHERE kind = 'first'), 'logged', 'unlogged')
    FROM installed
)
SELECT plant_id, month,
       coalesce(sum(count) FILTER (NOT is_claim), 0)::BIGINT AS billed,
       coalesce(sum(count) FILTER (is_claim), 0)::BIGINT AS recorded,
       coalesce(sum(count) FILTER (kind = 'unlogged'), 0)::BIGINT AS unlogged,
       coalesce(sum(count) FILTER (kind = 'namesake'), 0)::BIGINT AS namesake,
       coalesce(sum(count) FILTER (kind = 'elsewhere'), 0)::BIGINT AS elsewhere,
       coalesce(sum(count) FILTER (kind = 'repeated'), 0)::BIGINT AS repeated
FROM entries
WHERE plant_id IN (SELECT id FROM plant)
GROUP BY plant_id, month
