-- uses: graded_findings
SELECT level, if(level >= 1, f.plant_id, NULL) AS plant_id,
       if(level >= 2, f.facility_name, NULL) AS facility_name,
       if(level >= 3, f.is_panel, NULL) AS is_panel,
       count(*) FILTER (criticality_numeric = 1) AS critical,
       count(*) FILTER (criticality_numeric = 2) AS emergency,
       count(*) FILTER (criticality_numeric = 3) AS developing,
       count(DISTINCT defect_id) AS defects, count(DISTINCT equipment_id) AS equipment_count
FROM graded_findings f, (VALUES (0), (1), (2), (3)) levels(level)
GROUP BY 1, 2, 3, 4
