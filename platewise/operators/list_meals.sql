-- Meals of June 2026 by strict local day, with local wall-clock time and a per-subject rank.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals WHERE meal_time IS NOT NULL
), d AS (
    SELECT m.*, coalesce(s.time_zone, 'Europe/Lisbon') AS zone FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), f AS (
    SELECT *, CAST(timezone(zone, meal_time) AS DATE) AS strict_day, timezone(zone, meal_time) AS local_time FROM d
)
SELECT subject_id, meal_id, strict_day, local_time,
       CAST(row_number() OVER (PARTITION BY subject_id ORDER BY meal_time, meal_id) AS INTEGER) AS rank,
       meal_type, description, is_on_plan, calories, protein_g, carbs_g, fat_g, fiber_g, calcium_mg, iron_mg,
       magnesium_mg, potassium_mg, sodium_mg, vitamin_c_mg, vitamin_d_mcg, vitamin_b12_mcg, zinc_mg, notes,
       cooking_state, portion_weight_g, portion_basis
FROM f WHERE strict_day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
