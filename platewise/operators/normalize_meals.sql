-- Every meal once with its effective and strict local days.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
)
SELECT m.*,
       CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS effective_day,
       CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), m.meal_time) AS DATE) AS strict_day
FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
