SELECT t_sticker, numbers[1] AS first_number, list_max(numbers) AS largest_number,
       count(*) AS step_count,
       count(*) FILTER (numbers[1] < t_max AND t_max <= list_max(numbers)) AS understated_steps
FROM (SELECT *, regexp_extract_all(t_sticker, '[0-9]+')::DOUBLE[] AS numbers FROM inspection_step) s
LEFT JOIN defect_type t ON t.id = s.defect_type_id
WHERE NOT is_deleted AND t_sticker IS NOT NULL
GROUP BY t_sticker, numbers
