-- Totals and per-logged-day means of fiber and nine micronutrients over 2026-06-24..30.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), w AS (
    SELECT * FROM d WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'
), per AS (
    SELECT subject_id, count(DISTINCT day) AS logged_days,
           sum(fiber_g) AS fiber_g, sum(calcium_mg) AS calcium_mg, sum(iron_mg) AS iron_mg,
           sum(magnesium_mg) AS magnesium_mg, sum(potassium_mg) AS potassium_mg, sum(sodium_mg) AS sodium_mg,
           sum(vitamin_c_mg) AS vitamin_c_mg, sum(vitamin_d_mcg) AS vitamin_d_mcg,
           sum(vitamin_b12_mcg) AS vitamin_b12_mcg, sum(zinc_mg) AS zinc_mg
    FROM w GROUP BY subject_id
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM meals
), long AS (
    SELECT u.subject_id, coalesce(per.logged_days, 0) AS logged_days, x.nutrient, x.total, x.target
    FROM u LEFT JOIN per ON per.subject_id = u.subject_id,
    LATERAL (VALUES ('fiber_g', per.fiber_g, 32.6), ('calcium_mg', per.calcium_mg, 1000.0),
                    ('iron_mg', per.iron_mg, 8.0), ('magnesium_mg', per.magnesium_mg, 420.0),
                    ('potassium_mg', per.potassium_mg, 3400.0), ('sodium_mg', per.sodium_mg, 885.7),
                    ('vitamin_c_mg', per.vitamin_c_mg, 90.0), ('vitamin_d_mcg', per.vitamin_d_mcg, 15.0),
                    ('vitamin_b12_mcg', per.vitamin_b12_mcg, 2.4), ('zinc_mg', per.zinc_mg, 11.0)) AS x(nutrient, total, target)
)
SELECT subject_id, nutrient, CAST(logged_days AS INTEGER) AS logged_days,
       CAST(coalesce(total, 0) AS DECIMAL(18,2)) AS total,
       CASE WHEN logged_days > 0 THEN CAST(coalesce(total, 0) AS DOUBLE) / logged_days ELSE 0.0 END AS daily_mean,
       CAST(target AS DOUBLE) AS target
FROM long
