-- Intake on reliably logged days less the energy of the weight change, 2026-06-03 to 2026-06-30.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, sum(calories) AS kcal FROM d
    WHERE day BETWEEN DATE '2026-06-03' AND DATE '2026-06-30' GROUP BY subject_id, day
    HAVING count(*) >= 3 AND sum(calories) >= 1352 AND max(meal_time) - min(meal_time) >= INTERVAL 6 HOURS
), i AS (
    SELECT subject_id, CAST(count(*) AS INTEGER) AS ok_days, CAST(sum(kcal) AS DOUBLE) / count(*) AS mean_kcal
    FROM t GROUP BY subject_id
), w AS (
    SELECT subject_id, measurement_date AS day, CAST(
        CASE WHEN weight_kg >= 300 AND round(weight_kg / 10, 2) BETWEEN 20 AND 299.99 THEN round(weight_kg / 10, 2)
             WHEN weight_kg < 20 AND weight_kg * 10 BETWEEN 20 AND 299.99 THEN weight_kg * 10
             ELSE weight_kg END AS DOUBLE) AS kg
    FROM body_metrics
    WHERE weight_kg IS NOT NULL AND measurement_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-30'
), s AS (
    SELECT subject_id, 7 * regr_slope(kg, CAST(day - DATE '2026-06-30' AS DOUBLE)) AS slope_kg_per_week,
           max(day) - min(day) AS span
    FROM w GROUP BY subject_id HAVING count(DISTINCT day) >= 2
)
SELECT i.subject_id, ok_days, mean_kcal, slope_kg_per_week,
       mean_kcal - slope_kg_per_week / 7 * 7700 AS maintenance_kcal, ok_days >= 7 AND span >= 14 AS reliable
FROM i JOIN s ON s.subject_id = i.subject_id
