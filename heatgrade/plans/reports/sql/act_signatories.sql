WITH chosen AS (
    SELECT names.name, r.*,
           NOT EXISTS (FROM plant_reference own WHERE own.plant_name = names.name) AS is_default
    FROM (SELECT DISTINCT name FROM plant WHERE name IS NOT NULL) names, plant_reference r
), signed AS (
    SELECT *,
           unnest(if(len(signatories) > 0, generate_series(1, len(signatories)), [NULL])) AS place
    FROM chosen
    WHERE plant_name = if(is_default, 'Default', name)
)
SELECT name AS plant_name, service_type, is_default,
       if(service_type = 'Осмотр', NULL, montage.montage_name) AS montage_name,
       if(service_type = 'Осмотр', NULL, montage.montage_result) AS montage_result,
       if(service_type = 'Монтаж', NULL, inspection.inspection_name) AS inspection_name,
       if(service_type = 'Монтаж', NULL, inspection.inspection_result) AS inspection_result,
       place::INT AS signatory_no,
       signatories[place].position AS position, signatories[place].full_name AS full_name
FROM signed, (VALUES ('Все'), ('Монтаж'), ('Осмотр')) services(service_type)
