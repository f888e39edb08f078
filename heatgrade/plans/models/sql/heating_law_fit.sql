-- uses: loaded_steps
WITH points AS (
    SELECT defect_type_id, ln(load_factor) AS x, ln(t_observed_excess) AS y
    FROM loaded_steps
    WHERE defect_id IS NULL AND defect_type_id IS NOT NULL AND t_observed_excess > 0
      AND measured_current > 0 AND nominal_current > 0
      AND 10 * drawn BETWEEN 3 * rated AND 15 * rated
)
SELECT defect_type_id, count(*) AS readings, regr_slope(y, x) AS exponent,
       exp(regr_intercept(y, x)) AS full_load_rise, regr_r2(y, x) AS r_squared
FROM points
GROUP BY defect_type_id
HAVING count(*) >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
