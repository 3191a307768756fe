-- Episodes produced by the weekly breach rule, weeks 2025-10-06..2026-06-22 applied in order.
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
    SELECT subject_id, week_start, logged_days, x.nutrient, CAST(coalesce(x.s, 0) AS DOUBLE) / logged_days AS mean_daily, x.target
    FROM w, LATERAL (VALUES ('calcio_mg', calcio_mg, 1000.0), ('ferro_mg', ferro_mg, 8.0),
        ('magnesio_mg', magnesio_mg, 420.0), ('potassio_mg', potassio_mg, 3400.0), ('sodio_mg', sodio_mg, 885.7),
        ('vitamina_c_mg', vitamina_c_mg, 90.0), ('vitamina_d_mcg', vitamina_d_mcg, 15.0),
        ('vitamina_b12_mcg', vitamina_b12_mcg, 2.4), ('zinco_mg', zinco_mg, 11.0)) AS x(nutrient, s, target)
), b AS (
    SELECT subject_id, week_start, nutrient,
           CASE WHEN nutrient = 'sodio_mg' THEN mean_daily > target ELSE mean_daily < target END AS breach
    FROM long
), e AS (
    SELECT subject_id, nutrient, week_start, CAST(week_start + 6 AS DATE) AS event_date,
           CASE WHEN breach THEN 'raise' ELSE 'resolve' END AS action, CAST(NULL AS VARCHAR) AS suggestion
    FROM b
),
k AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'resolve' THEN 1 ELSE 0 END) OVER (
        PARTITION BY subject_id, nutrient ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
    FROM e
), r AS (
    SELECT subject_id, nutrient, k, count(*) AS weeks_below,
           arg_min(event_date, (week_start)) AS first_flagged_at,
           arg_max({'s': suggestion, 'd': event_date}, (week_start)) AS last
    FROM k WHERE action = 'raise' GROUP BY subject_id, nutrient, k
), c AS (
    SELECT subject_id, nutrient, k, event_date AS resolved_at FROM k WHERE action = 'resolve'
), ep AS (
    SELECT r.subject_id, r.nutrient,
           CAST(row_number() OVER (PARTITION BY r.subject_id, r.nutrient ORDER BY r.k) AS INTEGER) AS episode,
           r.first_flagged_at, CAST(r.weeks_below AS INTEGER) AS weeks_below,
           CAST(CASE r.nutrient WHEN 'zinco_mg' THEN 2 WHEN 'potassio_mg' THEN 2 WHEN 'vitamina_c_mg' THEN 2
                                WHEN 'vitamina_d_mcg' THEN 5 WHEN 'vitamina_b12_mcg' THEN 6 ELSE 3 END AS INTEGER) AS escalation_threshold,
           r.last.s AS last_suggestion, r.last.d AS last_reviewed_at, c.resolved_at, c.resolved_at IS NULL AS is_active
    FROM r LEFT JOIN c ON c.subject_id = r.subject_id AND c.nutrient = r.nutrient AND c.k = r.k
), episodes AS (
    SELECT subject_id, nutrient, episode, first_flagged_at, weeks_below, escalation_threshold,
           CASE WHEN weeks_below >= escalation_threshold + 2 THEN 'encaminhar'
                WHEN weeks_below >= escalation_threshold THEN 'red_flag'
                WHEN weeks_below >= 2 THEN 'reforco' ELSE 'sugestao' END AS escalation_level,
           last_suggestion, last_reviewed_at, resolved_at, is_active
    FROM ep
)
SELECT * FROM episodes
