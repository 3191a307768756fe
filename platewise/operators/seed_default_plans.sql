-- The default plan for every subject without an active training plan.
SELECT s.subject_id, 3 AS days_per_week_min, 4 AS days_per_week_max, 'PPL' AS split_type, 1 AS cardio_days,
       true AS is_active
FROM subjects s
WHERE NOT EXISTS (SELECT 1 FROM training_plans p WHERE p.subject_id = s.subject_id AND p.is_active)
