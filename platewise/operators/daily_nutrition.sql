-- Daily macro and micronutrient totals per subject and effective local day, with on-plan counts.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, count(*) AS n, count(*) FILTER (WHERE is_on_plan) AS on_plan,
           sum(calories) AS calories, sum(protein_g) AS protein_g, sum(carbs_g) AS carbs_g, sum(fat_g) AS fat_g,
           sum(calcium_mg) AS calcium_mg, sum(iron_mg) AS iron_mg, sum(magnesium_mg) AS magnesium_mg,
           sum(potassium_mg) AS potassium_mg, sum(vitamin_c_mg) AS vitamin_c_mg, sum(vitamin_d_mcg) AS vitamin_d_mcg,
           sum(vitamin_b12_mcg) AS vitamin_b12_mcg, sum(zinc_mg) AS zinc_mg
    FROM d WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    GROUP BY subject_id, day
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM meals
), cal AS (
    SELECT u.subject_id, CAST(g.day AS DATE) AS day
    FROM u, generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
)
SELECT cal.subject_id, cal.day,
       CAST(coalesce(calories, 0) AS DECIMAL(17,2)) AS calories,
       CAST(coalesce(protein_g, 0) AS DECIMAL(16,2)) AS protein_g,
       CAST(coalesce(carbs_g, 0) AS DECIMAL(16,2)) AS carbs_g,
       CAST(coalesce(fat_g, 0) AS DECIMAL(16,2)) AS fat_g,
       CAST(coalesce(calcium_mg, 0) AS DECIMAL(18,2)) AS calcium_mg,
       CAST(coalesce(iron_mg, 0) AS DECIMAL(17,2)) AS iron_mg,
       CAST(coalesce(magnesium_mg, 0) AS DECIMAL(17,2)) AS magnesium_mg,
       CAST(coalesce(potassium_mg, 0) AS DECIMAL(18,2)) AS potassium_mg,
       CAST(coalesce(vitamin_c_mg, 0) AS DECIMAL(17,2)) AS vitamin_c_mg,
       CAST(coalesce(vitamin_d_mcg, 0) AS DECIMAL(17,2)) AS vitamin_d_mcg,
       CAST(coalesce(vitamin_b12_mcg, 0) AS DECIMAL(17,2)) AS vitamin_b12_mcg,
       CAST(coalesce(zinc_mg, 0) AS DECIMAL(17,2)) AS zinc_mg,
       CAST(coalesce(calories, 0) AS DOUBLE) * 100.0 / 1721.0 AS pct_calories,
       CAST(coalesce(protein_g, 0) AS DOUBLE) * 100.0 / 170.9 AS pct_protein,
       CAST(coalesce(carbs_g, 0) AS DOUBLE) * 100.0 / 146.4 AS pct_carbs,
       CAST(coalesce(fat_g, 0) AS DOUBLE) * 100.0 / 53.4 AS pct_fat,
       CAST(coalesce(n, 0) AS BIGINT) AS meals_total,
       CAST(coalesce(on_plan, 0) AS BIGINT) AS meals_on_plan
FROM cal LEFT JOIN t ON t.subject_id = cal.subject_id AND t.day = cal.day
