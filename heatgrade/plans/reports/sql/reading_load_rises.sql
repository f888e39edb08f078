-- uses: loaded_steps
SELECT step_id, load_factor, load_factor_range, t_observed_excess, t_observed_excess_100,
       t_observed_excess_50, t_observed_excess_medium_fallback
FROM loaded_steps
