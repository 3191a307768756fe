-- Per subject and probe day of June 2026: latest weight on or before it and the weighing date before that.
WITH w AS (
    SELECT subject_id, measurement_date, arg_max(weight_kg, measurement_id) AS weight_kg
    FROM body_metrics WHERE weight_kg IS NOT NULL GROUP BY ALL
), p AS (
    SELECT *, lag(measurement_date) OVER (PARTITION BY subject_id ORDER BY measurement_date) AS prev_date,
              lag(weight_kg) OVER (PARTITION BY subject_id ORDER BY measurement_date) AS prev_weight_kg
    FROM w
), days AS (
    SELECT CAST(g.day AS DATE) AS day FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
)
SELECT DISTINCT ON (p.subject_id, days.day) p.subject_id, days.day, p.measurement_date AS weight_date, p.weight_kg,
       p.prev_date, p.prev_weight_kg
FROM p JOIN days ON p.measurement_date <= days.day
ORDER BY p.subject_id, days.day, p.measurement_date DESC
