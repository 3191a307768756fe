-- Per subject and strict day of June 2026: protein total, protein-bearing meals and longest gap.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.*, timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS local_time
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), f AS (
    SELECT *, CAST(local_time AS DATE) AS day FROM d
    WHERE CAST(local_time AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), q AS (
    SELECT subject_id, day, meal_time, meal_id, local_time, meal_type, protein_g,
           hour(local_time) + minute(local_time) / 60.0 + second(local_time) / 3600.0 AS h
    FROM f WHERE protein_g > 5
), g AS (
    SELECT *, greatest(h - coalesce(lag(h) OVER (PARTITION BY subject_id, day ORDER BY meal_time, meal_id), 6.0), 0.0) AS gap
    FROM q
), qd AS (
    SELECT subject_id, day, count(*) AS qualifying_meals, count(*) FILTER (WHERE protein_g >= 30) AS meals_30g,
           greatest(max(gap), greatest((23 + 59 / 60.0) - arg_max(h, (meal_time, meal_id)), 0.0)) AS gap,
           list({'local_time': local_time, 'meal_type': meal_type, 'protein_g': protein_g} ORDER BY meal_time, meal_id) AS qualifying
    FROM g GROUP BY subject_id, day
), a AS (
    SELECT subject_id, day, CAST(coalesce(sum(protein_g), 0) AS DECIMAL(16,2)) AS total_protein_g FROM f GROUP BY subject_id, day
)
SELECT a.subject_id, a.day, a.total_protein_g,
       CAST(coalesce(qualifying_meals, 0) AS INTEGER) AS qualifying_meals,
       CAST(coalesce(meals_30g, 0) AS INTEGER) AS meals_30g,
       coalesce(gap, (23 + 59 / 60.0) - 6.0) AS longest_gap_h,
       coalesce(qualifying, []) AS qualifying
FROM a LEFT JOIN qd ON qd.subject_id = a.subject_id AND qd.day = a.day
