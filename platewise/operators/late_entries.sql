-- Per subject and strict local day with a meal logged over 24 h late: late, early and worst delay.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.subject_id, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time) AS DATE) AS day,
           (epoch_us(logged_at) - epoch_us(meal_time)) / 3600000000.0 AS delay_h
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
)
SELECT subject_id, day, CAST(count(*) FILTER (WHERE delay_h > 24) AS INTEGER) AS late_meals,
       CAST(count(*) FILTER (WHERE delay_h < 0) AS INTEGER) AS early_meals, max(delay_h) AS max_delay_h
FROM d GROUP BY subject_id, day HAVING count(*) FILTER (WHERE delay_h > 24) > 0
