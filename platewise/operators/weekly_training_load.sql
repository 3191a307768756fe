-- Per subject and calendar week: sessions done and skipped, sets, volume and mean RPE of done sessions.
WITH w AS (
    SELECT *, CAST(date_trunc('week', workout_date) AS DATE) AS week_start FROM workouts
), s AS (
    SELECT subject_id, week_start, count(*) FILTER (WHERE NOT coalesce(skipped, false)) AS sessions,
           count(*) FILTER (WHERE coalesce(skipped, false)) AS skipped_sessions
    FROM w GROUP BY ALL
), l AS (
    SELECT w.subject_id, w.week_start, count(*) AS sets, sum(ws.weight_kg * ws.reps) AS volume,
           avg(CAST(ws.rpe AS DOUBLE)) AS mean_rpe
    FROM workout_sets ws JOIN w ON w.workout_id = ws.workout_id WHERE NOT coalesce(w.skipped, false) GROUP BY ALL
)
SELECT s.subject_id, s.week_start, s.sessions, s.skipped_sessions, coalesce(l.sets, 0) AS sets,
       CAST(coalesce(l.volume, 0) AS DECIMAL(27,2)) AS volume, CAST(l.mean_rpe AS DOUBLE) AS mean_rpe
FROM s LEFT JOIN l ON l.subject_id = s.subject_id AND l.week_start = s.week_start
