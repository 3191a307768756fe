-- Weeks of 2026-06-22 and 2026-06-29 per subject with an active plan: done, skipped, adherence, groups.
WITH p AS (
    SELECT DISTINCT ON (subject_id) subject_id, days_per_week_min, split_type
    FROM training_plans WHERE is_active ORDER BY subject_id, plan_id DESC
), weeks AS (
    SELECT p.*, w.week_start FROM p, (VALUES (DATE '2026-06-22'), (DATE '2026-06-29')) AS w(week_start)
), s AS (
    SELECT subject_id, CAST(date_trunc('week', workout_date) AS DATE) AS week_start,
           count(*) FILTER (WHERE NOT coalesce(skipped, false)) AS done,
           count(*) FILTER (WHERE coalesce(skipped, false)) AS skipped,
           list_sort(list_distinct(list(split_day) FILTER (WHERE NOT coalesce(skipped, false) AND split_day IS NOT NULL AND split_day <> ''))) AS groups
    FROM workouts GROUP BY ALL
)
SELECT weeks.subject_id, weeks.week_start, CAST(coalesce(s.done, 0) AS INTEGER) AS done,
       CAST(coalesce(s.skipped, 0) AS INTEGER) AS skipped,
       least(100.0, 100.0 * coalesce(s.done, 0) / greatest(weeks.days_per_week_min, 1)) AS adherence_pct,
       coalesce(s.groups, []) AS groups_trained,
       list_sort(list_filter(CASE weeks.split_type WHEN 'PPL' THEN ['push', 'pull', 'legs']
                                                   WHEN 'upper_lower' THEN ['upper', 'lower']
                                                   WHEN 'fullbody' THEN ['fullbody'] ELSE []::VARCHAR[] END,
                             lambda g: NOT list_contains(coalesce(s.groups, []), g))) AS groups_missed
FROM weeks LEFT JOIN s ON s.subject_id = weeks.subject_id AND s.week_start = weeks.week_start
