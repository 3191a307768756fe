-- Sessions dated 2026-05-31..2026-06-30 with set counts, newest first per subject.
WITH s AS (
    SELECT * FROM workouts WHERE workout_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
), c AS (
    SELECT workout_id, count(*) AS n FROM workout_sets GROUP BY workout_id
)
SELECT s.subject_id, s.workout_id, s.workout_date, s.workout_type, s.skipped, coalesce(c.n, 0) AS set_count,
       CAST(row_number() OVER (PARTITION BY s.subject_id ORDER BY s.workout_date DESC, s.workout_id DESC) AS INTEGER) AS rank
FROM s LEFT JOIN c ON c.workout_id = s.workout_id
