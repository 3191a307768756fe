-- Daily calories and macros per subject and effective local day, empty days as zeros.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.subject_id,
           CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day,
           m.calories, m.protein_g, m.carbs_g, m.fat_g, m.fiber_g
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, count(*) AS meals, sum(calories) AS calories, sum(protein_g) AS protein_g,
           sum(carbs_g) AS carbs_g, sum(fat_g) AS fat_g, sum(fiber_g) AS fiber_g
    FROM d WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY subject_id, day
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM meals
), cal AS (
    SELECT u.subject_id, CAST(g.day AS DATE) AS day
    FROM u, generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
)
SELECT cal.subject_id, cal.day,
       CAST(coalesce(t.meals, 0) AS BIGINT) AS meals,
       CAST(coalesce(t.calories, 0) AS DECIMAL(17,2)) AS calories,
       CAST(coalesce(t.protein_g, 0) AS DECIMAL(16,2)) AS protein_g,
       CAST(coalesce(t.carbs_g, 0) AS DECIMAL(16,2)) AS carbs_g,
       CAST(coalesce(t.fat_g, 0) AS DECIMAL(16,2)) AS fat_g,
       CAST(coalesce(t.fiber_g, 0) AS DECIMAL(16,2)) AS fiber_g,
       CAST(coalesce(t.calories, 0) AS DOUBLE) * 100.0 / 1721.0 AS pct_calories,
       CAST(coalesce(t.protein_g, 0) AS DOUBLE) * 100.0 / 170.9 AS pct_protein,
       CAST(coalesce(t.carbs_g, 0) AS DOUBLE) * 100.0 / 146.4 AS pct_carbs,
       CAST(coalesce(t.fat_g, 0) AS DOUBLE) * 100.0 / 53.4 AS pct_fat,
       CAST(coalesce(t.fiber_g, 0) AS DOUBLE) * 100.0 / 32.6 AS pct_fiber
FROM cal LEFT JOIN t ON t.subject_id = cal.subject_id AND t.day = cal.day
