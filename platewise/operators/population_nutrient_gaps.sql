-- Per week and alert nutrient: subjects logging, subjects breaching and their share.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), w AS (
    SELECT subject_id, CAST(date_trunc('week', day) AS DATE) AS week_start, count(DISTINCT day) AS logged_days,
           sum(calcium_mg) AS calcio_mg, sum(iron_mg) AS ferro_mg, sum(magnesium_mg) AS magnesio_mg,
           sum(potassium_mg) AS potassio_mg, sum(sodium_mg) AS sodio_mg, sum(vitamin_c_mg) AS vitamina_c_mg,
           sum(vitamin_d_mcg) AS vitamina_d_mcg, sum(vitamin_b12_mcg) AS vitamina_b12_mcg, sum(zinc_mg) AS zinco_mg
    FROM d WHERE day BETWEEN DATE '2025-10-06' AND DATE '2026-06-28' GROUP BY ALL
), long AS (
    SELECT week_start, x.nutrient, CAST(coalesce(x.s, 0) AS DOUBLE) / logged_days AS mean_daily, x.target
    FROM w, LATERAL (VALUES ('calcio_mg', calcio_mg, 1000.0), ('ferro_mg', ferro_mg, 8.0),
        ('magnesio_mg', magnesio_mg, 420.0), ('potassio_mg', potassio_mg, 3400.0), ('sodio_mg', sodio_mg, 885.7),
        ('vitamina_c_mg', vitamina_c_mg, 90.0), ('vitamina_d_mcg', vitamina_d_mcg, 15.0),
        ('vitamina_b12_mcg', vitamina_b12_mcg, 2.4), ('zinco_mg', zinco_mg, 11.0)) AS x(nutrient, s, target)
), b AS (
    SELECT week_start, nutrient,
           CASE WHEN nutrient = 'sodio_mg' THEN mean_daily > target ELSE mean_daily < target END AS breach
    FROM long
)
SELECT week_start, nutrient, count(*) AS subjects_logged, count(*) FILTER (WHERE breach) AS subjects_breaching,
       CAST(count(*) FILTER (WHERE breach) AS DOUBLE) / count(*) AS share
FROM b GROUP BY ALL
