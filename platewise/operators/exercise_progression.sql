-- Weekly best load and reps for names containing 'agach', latest eight weeks per subject.
WITH g AS (
    SELECT w.subject_id, CAST(date_trunc('week', w.workout_date) AS DATE) AS week_start,
           max(ws.weight_kg) AS max_weight_kg, max(ws.reps) AS max_reps
    FROM workout_sets ws JOIN workouts w ON w.workout_id = ws.workout_id
    WHERE lower(ws.exercise_name) LIKE '%agach%' GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY week_start DESC) AS rank FROM g
)
SELECT subject_id, CAST(rank AS INTEGER) AS rank, week_start, max_weight_kg, max_reps FROM r WHERE rank <= 8
