-- Per subject and local hour: timed meals, their share and protein.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.subject_id, hour(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), meal_time)) AS hour, m.protein_g
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), h AS (
    SELECT subject_id, CAST(hour AS INTEGER) AS hour, count(*) AS meals,
           CAST(coalesce(sum(protein_g), 0) AS DECIMAL(16,2)) AS protein_g
    FROM d GROUP BY ALL
)
SELECT subject_id, hour, meals, CAST(meals AS DOUBLE) / sum(meals) OVER (PARTITION BY subject_id) AS share, protein_g
FROM h
