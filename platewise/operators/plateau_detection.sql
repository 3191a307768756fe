-- Subjects whose two newest weeks with 'agach' sets have the same best load.
WITH g AS (
    SELECT w.subject_id, CAST(date_trunc('week', w.workout_date) AS DATE) AS week_start, max(ws.weight_kg) AS kg
    FROM workout_sets ws JOIN workouts w ON w.workout_id = ws.workout_id
    WHERE lower(ws.exercise_name) LIKE '%agach%' GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY week_start DESC) AS rank FROM g
), p AS (
    SELECT subject_id,
           max(week_start) FILTER (WHERE rank = 1) AS latest_week, max(kg) FILTER (WHERE rank = 1) AS latest_kg,
           max(week_start) FILTER (WHERE rank = 2) AS previous_week, max(kg) FILTER (WHERE rank = 2) AS previous_kg
    FROM r WHERE rank <= 2 GROUP BY subject_id
)
SELECT *, previous_week IS NOT NULL AND latest_kg IS NOT DISTINCT FROM previous_kg AS plateau FROM p
