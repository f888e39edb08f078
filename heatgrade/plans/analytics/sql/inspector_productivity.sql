-- uses: inspected_steps
WITH worked AS (
    SELECT inspector_id, date_trunc('month', started_at)::DATE AS month, sum(took) AS work_hours,
           sum(took * coalesce(installation_percentage, 0) / 100) AS installation_hours
    FROM (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 3.6e9 AS took FROM work_log)
    WHERE inspector_id IS NOT NULL AND took > 0
    GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM inspected_steps s
               WHERE s.status = 'COMPLETED' AND s.inspector_id = w.inspector_id
                 AND date_trunc('month', s.inspected_at) = w.month) AS readings
    FROM worked w
)
SELECT *, readings / work_hours AS readings_per_hour,
       rank() OVER (PARTITION BY month ORDER BY readings DESC) AS month_rank
FROM counted
