-- Weekly sets and volume per subject and muscle, as the primary one or on the side.
WITH e AS (
    SELECT exercise_id, lower(name) AS name_key, nullif(trim(lower(muscle_group)), '') AS main,
           list_distinct(list_filter(list_transform(string_split(coalesce(secondary_muscles, ''), ','),
                                                    lambda x: trim(lower(x))), lambda x: x <> '')) AS others
    FROM exercises
), s AS (
    SELECT w.subject_id, CAST(date_trunc('week', w.workout_date) AS DATE) AS week_start, s.set_id,
           s.weight_kg * s.reps AS volume,
           coalesce(s.exercise_id, (SELECT min(exercise_id) FROM e WHERE name_key = lower(s.exercise_name))) AS exercise_id
    FROM workout_sets s JOIN workouts w ON w.workout_id = s.workout_id WHERE w.skipped IS NOT TRUE
), m AS (
    SELECT s.*, e.main, list_filter(coalesce(e.others, []), lambda x: x IS DISTINCT FROM e.main) AS others
    FROM s LEFT JOIN e ON e.exercise_id = s.exercise_id
), r AS (
    SELECT subject_id, week_start, coalesce(main, 'unknown') AS muscle, 1 AS first, 0 AS second, volume
    FROM m WHERE main IS NOT NULL OR len(others) = 0
    UNION ALL
    SELECT subject_id, week_start, unnest(others), 0, 1, NULL FROM m
)
SELECT subject_id, week_start, muscle, CAST(sum(first) AS BIGINT) AS primary_sets,
       CAST(sum(second) AS BIGINT) AS secondary_sets, CAST(coalesce(sum(volume), 0) AS DECIMAL(27,2)) AS volume
FROM r GROUP BY subject_id, week_start, muscle
