-- uses: graded_steps
SELECT sticker_name, load_factor_range,
       count(*) FILTER (sticker AND camera) AS both_alarm,
       count(*) FILTER (sticker AND NOT camera) AS sticker_only,
       count(*) FILTER (camera AND NOT sticker) AS camera_only,
       count(*) FILTER (NOT sticker AND NOT camera) AS neither,
       (both_alarm + neither) / count(*) AS agreement
FROM (SELECT *, criticality_sticker_numeric = 2 AS sticker, criticality_load_numeric < 3 AS camera
      FROM graded_steps)
WHERE t_sticker_min IS NOT NULL AND t_observed_excess IS NOT NULL
GROUP BY sticker_name, load_factor_range
