-- Per subject, the active plan with the largest id.
SELECT DISTINCT ON (subject_id) plan_id, subject_id, created_at, days_per_week_min, days_per_week_max, split_type,
       cardio_days, is_active, notes
FROM training_plans WHERE is_active ORDER BY subject_id, plan_id DESC
