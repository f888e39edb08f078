-- uses: graded_findings
SELECT step_id, criticality,
       CASE WHEN (t_max <> 0 AND (t_observed <> 0 OR t_sticker <> '')) IS NOT TRUE THEN NULL
            WHEN t_over_max_excess = 0 THEN 'WITHIN_NORM'
            ELSE ['REPAIR_NOW', 'REPAIR'][criticality_numeric] END AS verdict,
       if(verdict <> 'WITHIN_NORM', t_over_max_excess, NULL) AS excess
FROM graded_findings
