-- Rows and distinct first-column values of the twelve stored tables.
SELECT 'subjects' AS table_name, count(*) AS row_count, count(DISTINCT subject_id) AS distinct_ids FROM subjects
UNION ALL SELECT 'exercises', count(*), count(DISTINCT exercise_id) FROM exercises
UNION ALL SELECT 'meals', count(*), count(DISTINCT meal_id) FROM meals
UNION ALL SELECT 'meal_changes', count(*), count(DISTINCT change_id) FROM meal_changes
UNION ALL SELECT 'day_notes', count(*), count(DISTINCT note_id) FROM day_notes
UNION ALL SELECT 'daily_summaries', count(*), count(DISTINCT summary_id) FROM daily_summaries
UNION ALL SELECT 'body_metrics', count(*), count(DISTINCT measurement_id) FROM body_metrics
UNION ALL SELECT 'workouts', count(*), count(DISTINCT workout_id) FROM workouts
UNION ALL SELECT 'workout_sets', count(*), count(DISTINCT set_id) FROM workout_sets
UNION ALL SELECT 'workout_logs', count(*), count(DISTINCT log_id) FROM workout_logs
UNION ALL SELECT 'training_plans', count(*), count(DISTINCT plan_id) FROM training_plans
UNION ALL SELECT 'alert_events', count(*), count(DISTINCT event_id) FROM alert_events
