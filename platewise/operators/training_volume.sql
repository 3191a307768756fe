-- Per subject: done sessions, their sets and lifted volume over 2026-06-01..30.
WITH s AS (
    SELECT * FROM workouts WHERE workout_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND NOT coalesce(skipped, false)
), per AS (
    SELECT subject_id, count(*) AS sessions FROM s GROUP BY subject_id
), lifted AS (
    SELECT s.subject_id, count(*) AS sets, sum(ws.weight_kg * ws.reps) AS volume
    FROM workout_sets ws JOIN s ON s.workout_id = ws.workout_id GROUP BY s.subject_id
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM workouts
)
SELECT u.subject_id, coalesce(per.sessions, 0) AS sessions, coalesce(lifted.sets, 0) AS sets,
       CAST(coalesce(lifted.volume, 0) AS DECIMAL(27,2)) AS volume
FROM u LEFT JOIN per ON per.subject_id = u.subject_id LEFT JOIN lifted ON lifted.subject_id = u.subject_id
