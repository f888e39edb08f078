-- uses: graded_findings
WITH rounded AS (
    -- Each pair is a fraction in units of its last printed digit, rounded with halves to even.
    SELECT *, list_transform(
        [[100 * drawn, rated],
         [rise_milli, 100],
         [lead_milli * rated * rated, 400 * drawn * drawn],
         [rise_milli * rated * rated, 100 * drawn * drawn],
         [(t_observed * 1000)::HUGEINT, 100],
         [(t_environment * 1000)::HUGEINT, 100],
         [(t_similar_unit * 1000)::HUGEINT, 100]],
        lambda f: sign(f[1]) * (
            abs(f[1]) // f[2] + (2 * (abs(f[1]) % f[2]) + abs(f[1]) // f[2] % 2 > f[2])::INT)
    ) AS digits
    FROM graded_findings
)
SELECT step_id,
       if(is_sticker_present, sticker_name, NULL) AS sticker_name,
       if(is_sticker_present, t_sticker, NULL) AS t_sticker,
       if(is_test_ready AND r.t_observed <> 0, digits[5] / 10, NULL) AS t_observed,
       if(is_test_ready AND r.t_environment <> 0, digits[6] / 10, NULL) AS t_environment,
       if(is_test_ready AND r.t_similar_unit <> 0, digits[7] / 10, NULL) AS t_similar_unit,
       if(is_test_ready, nullif(nominal_current, 0), NULL)::DECIMAL(9, 3) AS nominal_current,
       if(is_test_ready, nullif(measured_current, 0), NULL)::DECIMAL(9, 3) AS measured_current,
       if(is_test_ready, digits[1] / 100, NULL) AS load_factor,
       if(is_test_ready AND r.t_observed <> 0 AND r.t_environment <> 0, digits[2] / 10, NULL)
           AS t_observed_excess,
       if(is_test_ready AND load_factor_range = 'MEDIUM' AND lead_milli <> 0, digits[3] / 10, NULL)
           AS t_observed_excess_50,
       if(is_test_ready AND load_factor_range = 'HIGH' AND rise_milli <> 0, digits[4] / 10, NULL)
           AS t_observed_excess_100
FROM rounded r
