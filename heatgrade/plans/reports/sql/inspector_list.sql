SELECT id, full_name, position, row_number() OVER (ORDER BY full_name, id) AS row_no
FROM inspector
WHERE NOT is_deleted
