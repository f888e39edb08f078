-- uses: history_before_day
SELECT * EXCLUDE (first_day) FROM history_before_day WHERE first_day = '2026-02-01'
