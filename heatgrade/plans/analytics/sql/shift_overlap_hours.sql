-- uses: shift_participants
-- Walk each person's starts and ends in time, counting how many shifts are running.
WITH bounds AS (
    SELECT inspector_id, unnest([epoch_us(started_at), epoch_us(completed_at)]) AS instant,
           unnest([1, -1]) AS change
    FROM shift_participants
    WHERE completed_at > started_at
), stretches AS (
    SELECT inspector_id, count(*) FILTER (change = 1) AS begun,
           sum(sum(change)) OVER in_time AS running, lead(instant) OVER in_time - instant AS lasts
    FROM bounds
    GROUP BY inspector_id, instant
    WINDOW in_time AS (PARTITION BY inspector_id ORDER BY instant)
)
SELECT inspector_id, sum(begun)::BIGINT AS shifts, count(*) FILTER (running = 0) AS spells,
       sum(lasts * running) / 3.6e9 AS logged_hours,
       sum(lasts) FILTER (running > 0) / 3.6e9 AS covered_hours
FROM stretches
GROUP BY inspector_id
