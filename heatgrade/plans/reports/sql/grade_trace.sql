-- uses: graded_protocol
WITH listed AS (
    SELECT *, sticker_digits::HUGEINT * 1000 - (t_max * 1000)::HUGEINT AS sticker_milli
    FROM graded_findings SEMI JOIN graded_protocol USING (step_id)
), fractions (step_id, field, top, bottom, places) AS (
    SELECT step_id, field, (number * 1000)::HUGEINT, 1000, 3
    FROM listed UNPIVOT INCLUDE NULLS (
        number FOR field IN (t_max, t_excess, measured_current, nominal_current))
    UNION ALL
    SELECT step_id, field, (number * 1000)::HUGEINT, 1000, 2
    FROM listed UNPIVOT INCLUDE NULLS (
        number FOR field IN (t_environment, t_similar_unit, t_observed, t_observed_excess))
    UNION ALL
    SELECT step_id, 'load_factor', drawn, rated, 4 FROM listed
    UNION ALL
    SELECT step_id, 't_observed_excess_50', lead_milli * rated * rated, 4000 * drawn * drawn, 2
    FROM listed
    UNION ALL
    SELECT step_id, 't_observed_excess_100', rise_milli * rated * rated, 1000 * drawn * drawn, 2
    FROM listed
    UNION ALL
    SELECT step_id, 't_over_max_excess',
           if(t_sticker_excess > t_thermal_excess, sticker_milli, greatest(margin[1], 0)),
           if(t_sticker_excess > t_thermal_excess, 1000, margin[2]), 2
    FROM listed
), rounded AS (
    SELECT *, (10 ^ places)::HUGEINT AS unit, abs(top) * unit // bottom AS whole,
           whole + (2 * (abs(top) * unit % bottom) + whole % 2 > bottom)::INT AS digits
    FROM fractions
), texts (step_id, field, value) AS (
    SELECT step_id, field,
           CASE WHEN top <> 0 THEN
               if(top < 0 AND digits > 0, '-', '') || (digits // unit) || '.'
               || lpad((digits % unit)::VARCHAR, places, '0') END
    FROM rounded
    UNION ALL
    SELECT step_id,
           unnest(['t_sticker', 'load_factor_range', 'criticality', 'is_panel', 'criticality_sort',
                   'panel_sort']),
           unnest([t_sticker, load_factor_range, criticality, is_panel,
                   criticality_numeric::VARCHAR, NULL])
    FROM listed
)
SELECT step_id, field, coalesce(nullif(value, ''), 'N/A') AS value FROM texts
