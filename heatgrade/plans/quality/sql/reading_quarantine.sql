SELECT s.id AS step_id, inspection_id,
       list_filter([
           if(t_observed NOT BETWEEN -60 AND 400 OR t_environment NOT BETWEEN -60 AND 400
              OR t_similar_unit NOT BETWEEN -60 AND 400, 'IMPLAUSIBLE_TEMPERATURE', NULL),
           if(measured_current < 0 OR nominal_current < 0, 'NEGATIVE_CURRENT', NULL),
           if(t_observed IS NOT NULL AND t_environment IS NULL, 'NO_AMBIENT', NULL),
           if(t_max IS NULL OR t_excess IS NULL, 'NO_LIMIT', NULL),
           if(is_test_ready AND t_observed IS NULL, 'NO_READING', NULL),
           if(started_at IS NULL, 'NO_TIME', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM inspection_step s LEFT JOIN defect_type t ON t.id = s.defect_type_id
WHERE NOT is_deleted AND len(reasons) > 0
