-- uses: loaded_steps
-- The camera's margin over its limit is the fraction margin[1] / margin[2].
WITH ruled AS (
    SELECT s.*, t.name AS defect_type_name, t.short_name AS defect_type_short_name,
           t.t_max, t.t_excess, (t.t_excess * 1000)::HUGEINT AS limit_milli,
           nullif(regexp_extract(t_sticker, '[0-9]+'), '') AS sticker_digits,
           if(load_factor_range = 'MEDIUM' AND t_similar_unit IS NULL, 'ALONE', load_factor_range)
               AS rule
    FROM loaded_steps s JOIN defect_type t ON t.id = s.defect_type_id
), measured AS (
    SELECT *, sticker_digits::DOUBLE AS t_sticker_min,
           CASE rule
               WHEN 'LOW' THEN [rise_milli - 10000, 1000]
               WHEN 'ALONE' THEN [100 * rise_milli - 36 * limit_milli, 36000]
               WHEN 'MEDIUM' THEN
                   [lead_milli * rated * rated - 120000 * drawn * drawn, 4000 * drawn * drawn]
               WHEN 'HIGH' THEN
                   [rise_milli * rated * rated - limit_milli * drawn * drawn, 1000 * drawn * drawn]
               ELSE [rise_milli - limit_milli, 1000]
           END AS margin
    FROM ruled
)
SELECT *,
       if(t_sticker_min >= t_max, 2, 3) AS criticality_sticker_numeric,
       CASE WHEN rule IN ('LOW', 'ALONE') THEN if(margin[1] > 0, 1, 3)
            WHEN rule <> 'MEDIUM' AND margin[1] > 30 * margin[2] THEN 1
            ELSE if(margin[1] >= 0, 2, 3) END AS criticality_load_numeric,
       greatest(t_sticker_min - t_max, 0) AS t_sticker_excess,
       greatest(margin[1] / margin[2], 0) AS t_thermal_excess,
       greatest(t_sticker_excess, t_thermal_excess) AS t_over_max_excess,
       least(criticality_sticker_numeric, criticality_load_numeric) AS criticality_numeric,
       ['CRITICAL', 'EMERGENCY', 'DEVELOPING'][criticality_numeric] AS criticality
FROM measured
