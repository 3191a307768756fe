-- Per subject and probe day of June 2026: per-meal means over the three previous strict days.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.subject_id, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day,
           m.sodium_mg, m.carbs_g, m.calories
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM meals
), cal AS (
    SELECT u.subject_id, CAST(g.day AS DATE) AS day
    FROM u, generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
), a AS (
    SELECT cal.subject_id, cal.day,
           coalesce(CAST(sum(d.sodium_mg) AS DOUBLE) / nullif(count(d.sodium_mg), 0), 0.0) AS mean_sodium_mg,
           coalesce(CAST(sum(d.carbs_g) AS DOUBLE) / nullif(count(d.carbs_g), 0), 0.0) AS mean_carbs_g,
           coalesce(CAST(sum(d.calories) AS DOUBLE) / nullif(count(d.calories), 0), 0.0) AS mean_kcal
    FROM cal LEFT JOIN d ON d.subject_id = cal.subject_id AND d.day BETWEEN cal.day - 3 AND cal.day - 1
    GROUP BY cal.subject_id, cal.day
)
SELECT *, mean_sodium_mg > 885.7 AS sodium_above FROM a
