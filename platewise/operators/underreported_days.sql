-- Each of the last 7 strict days (to 2026-06-30): missing, suspect with flags, or ok.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, count(*) AS n, sum(calories) AS kcal,
           (epoch_us(max(meal_time)) - epoch_us(min(meal_time))) / 3600000000.0 AS span_h
    FROM d WHERE day BETWEEN DATE '2026-06-24' AND DATE '2026-06-30' GROUP BY subject_id, day
), u AS (
    SELECT subject_id FROM subjects UNION SELECT subject_id FROM meals
), cal AS (
    SELECT u.subject_id, CAST(g.day AS DATE) AS day
    FROM u, generate_series(TIMESTAMP '2026-06-24', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
), r AS (
    SELECT cal.subject_id, cal.day, CAST(coalesce(n, 0) AS INTEGER) AS meals,
           CAST(coalesce(kcal, 0) AS DECIMAL(17,2)) AS total_kcal, span_h
    FROM cal LEFT JOIN t ON t.subject_id = cal.subject_id AND t.day = cal.day
), f AS (
    SELECT *, CASE WHEN meals = 0 THEN []::VARCHAR[] ELSE list_filter(
        [CASE WHEN total_kcal < 1352 THEN 'kcal_baixa' END,
         CASE WHEN meals < 3 THEN 'poucas_refeicoes' END,
         CASE WHEN span_h < 6 THEN 'janela_curta' END], lambda x: x IS NOT NULL) END AS flags
    FROM r
)
SELECT subject_id, day,
       CASE WHEN meals = 0 THEN 'missing' WHEN len(flags) > 0 THEN 'suspect' ELSE 'ok' END AS status,
       meals, total_kcal, span_h, flags
FROM f
