-- Least-squares weight slope per subject over 2026-06-03..30, in kg per week.
WITH w AS (
    SELECT subject_id, measurement_date, CAST(weight_kg AS DOUBLE) AS y,
           CAST(measurement_date - DATE '2026-06-30' AS DOUBLE) AS x
    FROM body_metrics WHERE weight_kg IS NOT NULL AND measurement_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-30'
), per_date AS (
    SELECT subject_id, measurement_date, avg(y) AS mean_y FROM w GROUP BY ALL
), ends AS (
    SELECT subject_id, arg_min(mean_y, measurement_date) AS first_kg, arg_max(mean_y, measurement_date) AS last_kg,
           count(*) AS dates FROM per_date GROUP BY subject_id
), s AS (
    SELECT subject_id, count(*) AS n, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
           7 * regr_slope(y, x) AS slope_kg_per_week
    FROM w GROUP BY subject_id
)
SELECT s.subject_id, CAST(s.n AS INTEGER) AS n, s.first_date, s.last_date, ends.first_kg, ends.last_kg, s.slope_kg_per_week
FROM s JOIN ends ON ends.subject_id = s.subject_id WHERE ends.dates >= 2
