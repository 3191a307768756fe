-- Per subject, mean calories and protein on logged days with and without a session that was not skipped.
WITH d AS (
    SELECT m.subject_id, m.calories, m.protein_g,
           CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM (SELECT DISTINCT ON (meal_id) * FROM meals) m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, coalesce(sum(calories), 0)::DOUBLE AS kcal, coalesce(sum(protein_g), 0)::DOUBLE AS protein,
           EXISTS (SELECT 1 FROM workouts w WHERE w.subject_id = d.subject_id AND w.workout_date = d.day
                   AND w.skipped IS DISTINCT FROM true) AS trained
    FROM d GROUP BY subject_id, day
)
SELECT subject_id, count(*) FILTER (WHERE trained) AS training_days, avg(kcal) FILTER (WHERE trained) AS training_kcal,
       avg(protein) FILTER (WHERE trained) AS training_protein_g, count(*) FILTER (WHERE NOT trained) AS rest_days,
       avg(kcal) FILTER (WHERE NOT trained) AS rest_kcal, avg(protein) FILTER (WHERE NOT trained) AS rest_protein_g
FROM t GROUP BY subject_id
