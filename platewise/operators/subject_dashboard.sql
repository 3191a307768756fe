-- One overview row per subject for 2026-06-30: intake, weight, measurement status, training week, open alerts.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.subject_id, m.calories,
           CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), today AS (
    SELECT subject_id, count(*) AS n, sum(calories) AS kcal FROM d WHERE day = DATE '2026-06-30' GROUP BY subject_id
), w AS (
    SELECT subject_id, measurement_date, arg_max(weight_kg, measurement_id) AS weight_kg
    FROM body_metrics WHERE weight_kg IS NOT NULL AND measurement_date <= DATE '2026-06-30' GROUP BY ALL
), wl AS (
    SELECT subject_id, max(measurement_date) AS weight_date, arg_max(weight_kg, measurement_date) AS weight_kg
    FROM w GROUP BY subject_id
), ma AS (
    SELECT subject_id, CASE WHEN count(*) >= 2 THEN sum(CAST(weight_kg AS DOUBLE)) / count(*) END AS avg_7d
    FROM body_metrics WHERE weight_kg IS NOT NULL AND measurement_date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
    GROUP BY subject_id
), rem AS (
    SELECT subject_id, max(measurement_date) AS last_date FROM body_metrics
    WHERE measurement_date <= DATE '2026-06-30' GROUP BY subject_id
), sess AS (
    SELECT subject_id, count(*) AS n FROM workouts
    WHERE workout_date BETWEEN DATE '2026-06-29' AND DATE '2026-07-05' AND NOT coalesce(skipped, false)
    GROUP BY subject_id
), plan AS (
    SELECT DISTINCT ON (subject_id) subject_id, days_per_week_min
    FROM training_plans WHERE is_active ORDER BY subject_id, plan_id DESC
), e AS (
    SELECT DISTINCT ON (event_id) * FROM alert_events WHERE event_date <= DATE '2026-06-30'
), k AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'resolve' THEN 1 ELSE 0 END) OVER (
        PARTITION BY subject_id, nutrient ORDER BY seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
    FROM e
), open_eps AS (
    SELECT r.subject_id, count(*) AS n
    FROM (SELECT DISTINCT subject_id, nutrient, k FROM k WHERE action = 'raise') r
    WHERE NOT EXISTS (SELECT 1 FROM k c WHERE c.action = 'resolve' AND c.subject_id = r.subject_id
                      AND c.nutrient = r.nutrient AND c.k = r.k)
    GROUP BY r.subject_id
)
SELECT s.subject_id,
       CAST(coalesce(today.kcal, 0) AS DECIMAL(17,2)) AS calories_today,
       coalesce(today.n, 0) AS meals_today,
       wl.weight_date, wl.weight_kg, ma.avg_7d,
       CASE WHEN rem.last_date IS NULL THEN 'never' WHEN DATE '2026-06-30' - rem.last_date > 7 THEN 'overdue'
            ELSE 'fine' END AS measurement_status,
       coalesce(sess.n, 0) AS sessions_week,
       CASE WHEN plan.subject_id IS NOT NULL
            THEN least(100.0, 100.0 * coalesce(sess.n, 0) / greatest(plan.days_per_week_min, 1)) END AS adherence_pct,
       coalesce(open_eps.n, 0) AS open_alerts
FROM subjects s
LEFT JOIN today ON today.subject_id = s.subject_id
LEFT JOIN wl ON wl.subject_id = s.subject_id
LEFT JOIN ma ON ma.subject_id = s.subject_id
LEFT JOIN rem ON rem.subject_id = s.subject_id
LEFT JOIN sess ON sess.subject_id = s.subject_id
LEFT JOIN plan ON plan.subject_id = s.subject_id
LEFT JOIN open_eps ON open_eps.subject_id = s.subject_id
