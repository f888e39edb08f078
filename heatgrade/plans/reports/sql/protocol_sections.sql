-- uses: graded_findings
SELECT step_id, row_number() OVER listing AS row_no, section,
       section IS DISTINCT FROM lag(section) OVER listing AS starts_section
FROM (SELECT *, criticality || '_' || is_panel AS section FROM graded_findings)
WINDOW listing AS (
    ORDER BY criticality_numeric, is_panel, full_equipment_name, defect_type_name, unit_name,
             step_id)
