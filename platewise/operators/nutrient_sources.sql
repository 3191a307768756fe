-- The five foods that gave a subject most of each alert nutrient, 2026-06-03 to 2026-06-30.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.*, trim(regexp_replace(lower(description), '[\s\p{Z}]+', ' ', 'g')) AS food,
           CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(meal_time, logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), f AS (
    SELECT subject_id, food, count(*) AS meals, sum(calcium_mg) AS calcio_mg, sum(iron_mg) AS ferro_mg,
           sum(magnesium_mg) AS magnesio_mg, sum(potassium_mg) AS potassio_mg, sum(sodium_mg) AS sodio_mg,
           sum(vitamin_c_mg) AS vitamina_c_mg, sum(vitamin_d_mcg) AS vitamina_d_mcg,
           sum(vitamin_b12_mcg) AS vitamina_b12_mcg, sum(zinc_mg) AS zinco_mg
    FROM d WHERE day BETWEEN DATE '2026-06-03' AND DATE '2026-06-30' GROUP BY subject_id, food
), a AS (
    UNPIVOT f ON COLUMNS(* EXCLUDE (subject_id, food, meals)) INTO NAME nutrient VALUE amount
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, nutrient ORDER BY amount DESC, food) AS rank,
           sum(amount) OVER (PARTITION BY subject_id, nutrient) AS total
    FROM a WHERE amount > 0
)
SELECT subject_id, nutrient, rank, food, meals, amount, CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 5
