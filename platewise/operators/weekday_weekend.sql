-- Weekday versus weekend mean day totals over the strict days 2026-06-17..30.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, isodow(day) >= 6 AS weekend,
           coalesce(sum(calories), 0) AS calories, coalesce(sum(protein_g), 0) AS protein_g,
           coalesce(sum(carbs_g), 0) AS carbs_g, coalesce(sum(fat_g), 0) AS fat_g,
           coalesce(sum(sodium_mg), 0) AS sodium_mg
    FROM d WHERE day BETWEEN DATE '2026-06-17' AND DATE '2026-06-30' GROUP BY subject_id, day
), a AS (
    SELECT subject_id,
           CAST(count(*) FILTER (WHERE NOT weekend) AS INTEGER) AS wd_days,
           CAST(avg(CAST(calories AS DOUBLE)) FILTER (WHERE NOT weekend) AS DOUBLE) AS wd_calories,
           CAST(avg(CAST(protein_g AS DOUBLE)) FILTER (WHERE NOT weekend) AS DOUBLE) AS wd_protein_g,
           avg(CAST(carbs_g AS DOUBLE)) FILTER (WHERE NOT weekend) AS wd_carbs_g,
           avg(CAST(fat_g AS DOUBLE)) FILTER (WHERE NOT weekend) AS wd_fat_g,
           avg(CAST(sodium_mg AS DOUBLE)) FILTER (WHERE NOT weekend) AS wd_sodium_mg,
           CAST(count(*) FILTER (WHERE weekend) AS INTEGER) AS we_days,
           CAST(avg(CAST(calories AS DOUBLE)) FILTER (WHERE weekend) AS DOUBLE) AS we_calories,
           CAST(avg(CAST(protein_g AS DOUBLE)) FILTER (WHERE weekend) AS DOUBLE) AS we_protein_g,
           avg(CAST(carbs_g AS DOUBLE)) FILTER (WHERE weekend) AS we_carbs_g,
           avg(CAST(fat_g AS DOUBLE)) FILTER (WHERE weekend) AS we_fat_g,
           avg(CAST(sodium_mg AS DOUBLE)) FILTER (WHERE weekend) AS we_sodium_mg
    FROM t GROUP BY subject_id
)
SELECT *, CASE WHEN wd_days > 0 AND we_days > 0
               THEN 100.0 * (we_calories - wd_calories) / greatest(wd_calories, 1.0) END AS kcal_gap_pct
FROM a
