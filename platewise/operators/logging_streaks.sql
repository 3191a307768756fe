-- Maximal runs of consecutive effective local days with a meal, per subject.
WITH d AS (
    SELECT DISTINCT m.subject_id,
           CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM meals m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), i AS (
    SELECT subject_id, day, day - CAST(row_number() OVER (PARTITION BY subject_id ORDER BY day) AS INTEGER) AS island FROM d
)
SELECT subject_id, min(day) AS streak_start, max(day) AS streak_end,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM i GROUP BY subject_id, island
