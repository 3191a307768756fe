-- Rows of each table that go with subject 4242, and those that stay.
WITH r AS (
    SELECT 'subjects' AS table_name, subject_id = 4242 AS gone FROM subjects
    UNION ALL SELECT 'exercises', false FROM exercises
    UNION ALL SELECT 'meals', subject_id = 4242 FROM meals
    UNION ALL SELECT 'meal_changes', subject_id = 4242
        OR meal_id IN (SELECT meal_id FROM meals WHERE subject_id = 4242) FROM meal_changes
    UNION ALL SELECT 'day_notes', subject_id = 4242 FROM day_notes
    UNION ALL SELECT 'daily_summaries', subject_id = 4242 FROM daily_summaries
    UNION ALL SELECT 'body_metrics', subject_id = 4242 FROM body_metrics
    UNION ALL SELECT 'workouts', subject_id = 4242 FROM workouts
    UNION ALL SELECT 'workout_sets', workout_id IN (SELECT workout_id FROM workouts WHERE subject_id = 4242)
        FROM workout_sets
    UNION ALL SELECT 'workout_logs', subject_id = 4242 FROM workout_logs
    UNION ALL SELECT 'training_plans', subject_id = 4242 FROM training_plans
    UNION ALL SELECT 'alert_events', subject_id = 4242 FROM alert_events
)
SELECT table_name, count(*) FILTER (WHERE gone) AS deleted_rows, count(*) FILTER (WHERE gone IS NOT TRUE) AS kept_rows
FROM r GROUP BY table_name
