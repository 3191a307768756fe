-- Each subject's five most frequent exercise names by set count over 2026-06-01..30.
WITH g AS (
    SELECT w.subject_id, ws.exercise_name, count(*) AS sets, max(ws.weight_kg) AS max_weight_kg
    FROM workout_sets ws JOIN workouts w ON w.workout_id = ws.workout_id
    WHERE w.workout_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY sets DESC, exercise_name ASC NULLS LAST) AS rank FROM g
)
SELECT subject_id, CAST(rank AS INTEGER) AS rank, exercise_name, sets, max_weight_kg FROM r WHERE rank <= 5
