-- Every meal once; missing nutrients take the exact median of the same food, rounded half up.
WITH m AS (
    SELECT DISTINCT ON (meal_id) *, trim(regexp_replace(lower(description), '[\s\p{Z}]+', ' ', 'g')) AS food
    FROM meals
), t AS (
    SELECT food, median(CAST(calories AS DECIMAL(12,3))) AS calories,
           median(CAST(protein_g AS DECIMAL(12,3))) AS protein_g,
           median(CAST(carbs_g AS DECIMAL(12,3))) AS carbs_g, median(CAST(fat_g AS DECIMAL(12,3))) AS fat_g,
           median(CAST(fiber_g AS DECIMAL(12,3))) AS fiber_g,
           median(CAST(calcium_mg AS DECIMAL(12,3))) AS calcium_mg,
           median(CAST(iron_mg AS DECIMAL(12,3))) AS iron_mg,
           median(CAST(magnesium_mg AS DECIMAL(12,3))) AS magnesium_mg,
           median(CAST(potassium_mg AS DECIMAL(12,3))) AS potassium_mg,
           median(CAST(sodium_mg AS DECIMAL(12,3))) AS sodium_mg,
           median(CAST(vitamin_c_mg AS DECIMAL(12,3))) AS vitamin_c_mg,
           median(CAST(vitamin_d_mcg AS DECIMAL(12,3))) AS vitamin_d_mcg,
           median(CAST(vitamin_b12_mcg AS DECIMAL(12,3))) AS vitamin_b12_mcg,
           median(CAST(zinc_mg AS DECIMAL(12,3))) AS zinc_mg
    FROM m WHERE food IS NOT NULL GROUP BY food
)
SELECT m.meal_id, m.subject_id,
       coalesce(m.calories, round(t.calories, 2)) AS calories,
       coalesce(m.protein_g, round(t.protein_g, 2)) AS protein_g,
       coalesce(m.carbs_g, round(t.carbs_g, 2)) AS carbs_g, coalesce(m.fat_g, round(t.fat_g, 2)) AS fat_g,
       coalesce(m.fiber_g, round(t.fiber_g, 2)) AS fiber_g,
       coalesce(m.calcium_mg, round(t.calcium_mg, 2)) AS calcium_mg,
       coalesce(m.iron_mg, round(t.iron_mg, 2)) AS iron_mg,
       coalesce(m.magnesium_mg, round(t.magnesium_mg, 2)) AS magnesium_mg,
       coalesce(m.potassium_mg, round(t.potassium_mg, 2)) AS potassium_mg,
       coalesce(m.sodium_mg, round(t.sodium_mg, 2)) AS sodium_mg,
       coalesce(m.vitamin_c_mg, round(t.vitamin_c_mg, 2)) AS vitamin_c_mg,
       coalesce(m.vitamin_d_mcg, round(t.vitamin_d_mcg, 2)) AS vitamin_d_mcg,
       coalesce(m.vitamin_b12_mcg, round(t.vitamin_b12_mcg, 2)) AS vitamin_b12_mcg,
       coalesce(m.zinc_mg, round(t.zinc_mg, 2)) AS zinc_mg,
       list_filter([CASE WHEN m.calories IS NULL AND t.calories IS NOT NULL THEN 'calories' END,
                    CASE WHEN m.protein_g IS NULL AND t.protein_g IS NOT NULL THEN 'protein_g' END,
                    CASE WHEN m.carbs_g IS NULL AND t.carbs_g IS NOT NULL THEN 'carbs_g' END,
                    CASE WHEN m.fat_g IS NULL AND t.fat_g IS NOT NULL THEN 'fat_g' END,
                    CASE WHEN m.fiber_g IS NULL AND t.fiber_g IS NOT NULL THEN 'fiber_g' END,
                    CASE WHEN m.calcium_mg IS NULL AND t.calcium_mg IS NOT NULL THEN 'calcium_mg' END,
                    CASE WHEN m.iron_mg IS NULL AND t.iron_mg IS NOT NULL THEN 'iron_mg' END,
                    CASE WHEN m.magnesium_mg IS NULL AND t.magnesium_mg IS NOT NULL THEN 'magnesium_mg' END,
                    CASE WHEN m.potassium_mg IS NULL AND t.potassium_mg IS NOT NULL THEN 'potassium_mg' END,
                    CASE WHEN m.sodium_mg IS NULL AND t.sodium_mg IS NOT NULL THEN 'sodium_mg' END,
                    CASE WHEN m.vitamin_c_mg IS NULL AND t.vitamin_c_mg IS NOT NULL THEN 'vitamin_c_mg' END,
                    CASE WHEN m.vitamin_d_mcg IS NULL AND t.vitamin_d_mcg IS NOT NULL THEN 'vitamin_d_mcg' END,
                    CASE WHEN m.vitamin_b12_mcg IS NULL AND t.vitamin_b12_mcg IS NOT NULL THEN 'vitamin_b12_mcg' END,
                    CASE WHEN m.zinc_mg IS NULL AND t.zinc_mg IS NOT NULL THEN 'zinc_mg' END], lambda x: x IS NOT NULL) AS filled
FROM m LEFT JOIN t ON t.food = m.food
