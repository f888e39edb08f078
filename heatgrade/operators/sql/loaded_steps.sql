-- Live steps with their load. Values in thousandths are whole numbers, which compare exactly.
WITH scaled AS (
    SELECT * EXCLUDE (id), id AS step_id,
           ((t_observed - t_environment) * 1000)::HUGEINT AS rise_milli,
           ((t_observed - t_similar_unit) * 1000)::HUGEINT AS lead_milli,
           nullif((measured_current * 1000)::HUGEINT, 0) * sign(nominal_current) AS drawn,
           nullif(abs(nominal_current * 1000)::HUGEINT, 0) AS rated
    FROM inspection_step
    WHERE NOT is_deleted
)
SELECT *,
       drawn / rated AS load_factor,
       CASE WHEN 10 * drawn < 3 * rated THEN 'LOW'
            WHEN 10 * drawn < 6 * rated THEN 'MEDIUM'
            WHEN drawn <= rated THEN 'HIGH'
            ELSE 'OVERLOAD' END AS load_factor_range,
       t_observed - t_environment AS t_observed_excess,
       rise_milli * rated * rated / (1000 * drawn * drawn) AS t_observed_excess_100,
       lead_milli * rated * rated / (4000 * drawn * drawn) AS t_observed_excess_50,
       rise_milli / 360 AS t_observed_excess_medium_fallback
FROM scaled
