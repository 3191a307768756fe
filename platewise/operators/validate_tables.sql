-- Every row that breaks a declared constraint, once per reason.
WITH dup AS (
    SELECT 'subjects' AS table_name, subject_id AS row_id FROM subjects GROUP BY subject_id HAVING count(*) > 1
    UNION ALL SELECT 'exercises', exercise_id FROM exercises GROUP BY exercise_id HAVING count(*) > 1
    UNION ALL SELECT 'meals', meal_id FROM meals GROUP BY meal_id HAVING count(*) > 1
    UNION ALL SELECT 'day_notes', note_id FROM day_notes GROUP BY note_id HAVING count(*) > 1
    UNION ALL SELECT 'daily_summaries', summary_id FROM daily_summaries GROUP BY summary_id HAVING count(*) > 1
    UNION ALL SELECT 'body_metrics', measurement_id FROM body_metrics GROUP BY measurement_id HAVING count(*) > 1
    UNION ALL SELECT 'workouts', workout_id FROM workouts GROUP BY workout_id HAVING count(*) > 1
    UNION ALL SELECT 'workout_sets', set_id FROM workout_sets GROUP BY set_id HAVING count(*) > 1
    UNION ALL SELECT 'training_plans', plan_id FROM training_plans GROUP BY plan_id HAVING count(*) > 1
), unknown AS (
    SELECT 'meals' AS table_name, meal_id AS row_id FROM meals WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
    UNION ALL SELECT 'day_notes', note_id FROM day_notes WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
    UNION ALL SELECT 'daily_summaries', summary_id FROM daily_summaries WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
    UNION ALL SELECT 'body_metrics', measurement_id FROM body_metrics WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
    UNION ALL SELECT 'workouts', workout_id FROM workouts WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
    UNION ALL SELECT 'training_plans', plan_id FROM training_plans WHERE subject_id NOT IN (SELECT subject_id FROM subjects)
), long AS (
    SELECT 'exercises' AS table_name, exercise_id AS row_id FROM exercises
    WHERE length(name) > 150 OR length(muscle_group) > 100 OR length(equipment) > 100
       OR length(movement_pattern) > 100 OR length(difficulty) > 20
    UNION ALL SELECT 'workout_sets', set_id FROM workout_sets WHERE length(exercise_name) > 150 OR length(alternative_for) > 150
    UNION ALL SELECT 'workouts', workout_id FROM workouts
    WHERE length(workout_type) > 100 OR length(location) > 100 OR length(split_day) > 20
    UNION ALL SELECT 'meals', meal_id FROM meals
    WHERE length(meal_type) > 50 OR length(cooking_state) > 20 OR length(portion_basis) > 20
    UNION ALL SELECT 'training_plans', plan_id FROM training_plans WHERE length(split_type) > 50
    UNION ALL SELECT 'body_metrics', measurement_id FROM body_metrics
    WHERE length(bmi_class) > 50 OR length(metabolic_risk) > 50 OR length(body_fat_class) > 50 OR length(amc_class) > 50
), all_issues AS (
    SELECT table_name, row_id, 'duplicate_id' AS reason FROM dup
    UNION ALL SELECT table_name, row_id, 'unknown_subject' FROM unknown
    UNION ALL SELECT table_name, row_id, 'too_long' FROM long
    UNION ALL SELECT 'daily_summaries', d.summary_id, 'duplicate_day' FROM daily_summaries d
    WHERE EXISTS (SELECT 1 FROM daily_summaries o WHERE o.subject_id = d.subject_id
                  AND o.summary_date = d.summary_date AND o.summary_id <> d.summary_id)
    UNION ALL SELECT 'workout_sets', set_id, 'unknown_workout' FROM workout_sets
    WHERE workout_id NOT IN (SELECT workout_id FROM workouts)
    UNION ALL SELECT 'workout_sets', set_id, 'unknown_exercise' FROM workout_sets
    WHERE exercise_id IS NOT NULL AND exercise_id NOT IN (SELECT exercise_id FROM exercises)
)
SELECT DISTINCT table_name, CAST(row_id AS BIGINT) AS row_id, reason FROM all_issues
