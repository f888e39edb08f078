-- uses: shift_participants
WITH RECURSIVE people AS (
    SELECT * FROM shift_participants WHERE inspector_id IN (SELECT id FROM inspector)
), links AS (
    SELECT DISTINCT x.inspector_id AS a, y.inspector_id AS b
    FROM people x JOIN people y USING (work_log_id)
    WHERE a <> b
), reach (inspector_id, other) AS (
    SELECT id, id FROM inspector
    UNION
    SELECT inspector_id, b FROM reach JOIN links ON a = other
)
SELECT inspector_id, min(other) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE a = inspector_id) AS colleagues
FROM reach
GROUP BY inspector_id
