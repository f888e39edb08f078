-- uses: graded_steps
SELECT step_id, t_sticker_min, criticality_sticker_numeric, criticality_load_numeric,
       t_sticker_excess, t_thermal_excess, t_over_max_excess, criticality_numeric, criticality
FROM graded_steps
