-- uses: graded_findings
WITH points AS (
    SELECT defect_id, started_at, t_observed_excess_100 AS y,
           (epoch_us(started_at) - first_value(epoch_us(started_at)) OVER newest) / 86400e6 AS x,
           first_value(t_excess) OVER newest AS permitted
    FROM graded_findings
    WHERE defect_status = 'DETECTED' AND started_at IS NOT NULL AND 10 * drawn >= 3 * rated
      AND t_observed_excess_100 IS NOT NULL
    WINDOW newest AS (PARTITION BY defect_id ORDER BY started_at DESC, step_id DESC)
)
SELECT defect_id, count(*) AS readings, regr_slope(y, x) AS slope_per_day,
       regr_intercept(y, x) AS fitted_rise,
       if(slope_per_day > 0.001 + 1e-9, (permitted - fitted_rise) / slope_per_day, NULL)
           AS days_to_limit
FROM points
GROUP BY defect_id, permitted
HAVING count(DISTINCT started_at::DATE) >= 3
