-- Sets that remain after deleting sessions dated before 2026-01-01 (and sets of unknown sessions).
SELECT ws.* FROM workout_sets ws
WHERE ws.workout_id IN (SELECT workout_id FROM workouts WHERE workout_date >= DATE '2026-01-01')
