-- uses: folder_visits
SELECT *, row_number() OVER (PARTITION BY plant_name ORDER BY inspection_date) AS row_no
FROM (SELECT DISTINCT plant_name, started_at::DATE AS inspection_date
      FROM folder_visits
      WHERE started_at BETWEEN '2026-02-01 00:00:00' AND '2026-04-30 00:00:00')
