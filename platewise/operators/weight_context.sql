-- Weighing context per subject and probe day of June 2026: as-of weights, moving averages, prior intake.
WITH w AS (
    SELECT subject_id, measurement_date, arg_max(weight_kg, measurement_id) AS weight_kg
    FROM body_metrics WHERE weight_kg IS NOT NULL GROUP BY ALL
), p AS (
    SELECT *, lag(measurement_date) OVER (PARTITION BY subject_id ORDER BY measurement_date) AS prev_date,
              lag(weight_kg) OVER (PARTITION BY subject_id ORDER BY measurement_date) AS prev_weight_kg
    FROM w
), days AS (
    SELECT CAST(g.day AS DATE) AS day FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
), wa AS (
    SELECT DISTINCT ON (p.subject_id, days.day) p.subject_id, days.day, p.measurement_date AS weight_date, p.weight_kg,
           p.prev_date, p.prev_weight_kg
    FROM p JOIN days ON p.measurement_date <= days.day
    ORDER BY p.subject_id, days.day, p.measurement_date DESC
), rows_w AS (
    SELECT subject_id, measurement_date, weight_kg FROM body_metrics WHERE weight_kg IS NOT NULL
), ma AS (
    SELECT a.subject_id, a.day,
           count(r.weight_kg) FILTER (WHERE r.measurement_date > a.day - 7) AS n7,
           sum(CAST(r.weight_kg AS DOUBLE)) FILTER (WHERE r.measurement_date > a.day - 7) AS s7,
           count(r.weight_kg) AS n14, sum(CAST(r.weight_kg AS DOUBLE)) AS s14
    FROM wa a LEFT JOIN rows_w r ON r.subject_id = a.subject_id AND r.measurement_date BETWEEN a.day - 13 AND a.day
    GROUP BY a.subject_id, a.day
), m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), md AS (
    SELECT m.subject_id, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day,
           m.sodium_mg, m.carbs_g, m.calories
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), intake AS (
    SELECT a.subject_id, a.day,
           coalesce(CAST(sum(md.sodium_mg) AS DOUBLE) / nullif(count(md.sodium_mg), 0), 0.0) AS mean_sodium_mg,
           coalesce(CAST(sum(md.carbs_g) AS DOUBLE) / nullif(count(md.carbs_g), 0), 0.0) AS mean_carbs_g,
           coalesce(CAST(sum(md.calories) AS DOUBLE) / nullif(count(md.calories), 0), 0.0) AS mean_kcal
    FROM wa a LEFT JOIN md ON md.subject_id = a.subject_id AND md.day BETWEEN a.day - 3 AND a.day - 1
    GROUP BY a.subject_id, a.day
)
SELECT wa.subject_id, wa.day, wa.weight_date, wa.weight_kg, wa.prev_date, wa.prev_weight_kg,
       CASE WHEN ma.n7 >= 2 THEN ma.s7 / ma.n7 END AS avg_7d, CASE WHEN ma.n14 >= 3 THEN ma.s14 / ma.n14 END AS avg_14d,
       intake.mean_sodium_mg, intake.mean_carbs_g, intake.mean_kcal, intake.mean_sodium_mg > 885.7 AS sodium_above
FROM wa JOIN ma ON ma.subject_id = wa.subject_id AND ma.day = wa.day
JOIN intake ON intake.subject_id = wa.subject_id AND intake.day = wa.day
