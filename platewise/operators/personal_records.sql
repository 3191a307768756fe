-- Per subject and catalog exercise: heaviest load, first date, most reps at it and sets at it.
WITH s AS (
    SELECT w.subject_id, ws.exercise_id, ws.weight_kg, ws.reps, w.workout_date
    FROM workout_sets ws JOIN workouts w ON w.workout_id = ws.workout_id
    WHERE NOT coalesce(w.skipped, false) AND ws.exercise_id IS NOT NULL AND ws.weight_kg IS NOT NULL
), b AS (
    SELECT subject_id, exercise_id, max(weight_kg) AS best_kg FROM s GROUP BY ALL
)
SELECT b.subject_id, b.exercise_id, b.best_kg, min(s.workout_date) AS first_date, max(s.reps) AS best_reps,
       count(*) AS sets_at_best
FROM b JOIN s ON s.subject_id = b.subject_id AND s.exercise_id = b.exercise_id AND s.weight_kg = b.best_kg
GROUP BY ALL
