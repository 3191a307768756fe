-- Stored day summaries whose totals or meal counts no longer match their meals.
WITH m AS (
    SELECT DISTINCT ON (meal_id) * FROM meals
), d AS (
    SELECT m.*, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), coalesce(m.meal_time, m.logged_at)) AS DATE) AS day
    FROM m LEFT JOIN subjects s ON s.subject_id = m.subject_id
), t AS (
    SELECT subject_id, day, count(*) AS n, count(*) FILTER (WHERE is_on_plan) AS on_plan,
           coalesce(sum(calories), 0) AS calories, coalesce(sum(protein_g), 0) AS protein_g,
           coalesce(sum(carbs_g), 0) AS carbs_g, coalesce(sum(fat_g), 0) AS fat_g, coalesce(sum(fiber_g), 0) AS fiber_g
    FROM d GROUP BY subject_id, day
), j AS (
    SELECT ds.subject_id, ds.summary_date, ds.total_calories AS stored_calories,
           list_filter([
               CASE WHEN ds.total_calories IS DISTINCT FROM coalesce(t.calories, 0) THEN 'total_calories' END,
               CASE WHEN ds.total_protein_g IS DISTINCT FROM coalesce(t.protein_g, 0) THEN 'total_protein_g' END,
               CASE WHEN ds.total_carbs_g IS DISTINCT FROM coalesce(t.carbs_g, 0) THEN 'total_carbs_g' END,
               CASE WHEN ds.total_fat_g IS DISTINCT FROM coalesce(t.fat_g, 0) THEN 'total_fat_g' END,
               CASE WHEN ds.total_fiber_g IS DISTINCT FROM coalesce(t.fiber_g, 0) THEN 'total_fiber_g' END,
               CASE WHEN ds.meals_total IS DISTINCT FROM coalesce(t.n, 0) THEN 'meals_total' END,
               CASE WHEN ds.meals_on_plan IS DISTINCT FROM coalesce(t.on_plan, 0) THEN 'meals_on_plan' END],
               lambda x: x IS NOT NULL) AS drifted,
           CAST(coalesce(t.calories, 0) AS DECIMAL(17,2)) AS current_calories
    FROM daily_summaries ds LEFT JOIN t ON t.subject_id = ds.subject_id AND t.day = ds.summary_date
)
SELECT subject_id, summary_date, drifted, stored_calories, current_calories FROM j WHERE len(drifted) > 0
