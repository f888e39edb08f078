-- uses: findings_with_history
SELECT * EXCLUDE (first_day) FROM findings_with_history WHERE first_day = '2026-03-17'
