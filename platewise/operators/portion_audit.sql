-- Calories per 100 g of each weighed meal against the medians of its food per basis.
WITH weighed AS (
    SELECT DISTINCT meal_id,
           trim(regexp_replace(lower(description), '[\s\p{Z}]+', ' ', 'g')) AS food, portion_basis,
           CAST((CAST(calories * 100 AS HUGEINT) * 20000 + CAST(portion_weight_g * 100 AS HUGEINT))
                // (2 * CAST(portion_weight_g * 100 AS HUGEINT)) AS DOUBLE) AS density
    FROM meals WHERE calories IS NOT NULL AND portion_weight_g > 0),
bases(basis, place) AS (VALUES ('peso_cru', 1), ('peso_cozido', 2), ('peso_congelado', 3)),
typical AS (
    SELECT food, basis, place, quantile_cont(density, 0.5) AS typical
    FROM weighed JOIN bases ON basis = portion_basis GROUP BY ALL),
ranked AS (
    SELECT w.*, t.basis, t.typical, row_number() OVER (
        PARTITION BY meal_id ORDER BY abs(density - typical), t.basis IS DISTINCT FROM portion_basis, place) AS n
    FROM weighed w JOIN typical t USING (food))
SELECT meal_id, food, portion_basis, density / 100 AS density, basis AS nearest_basis,
       typical / 100 AS typical_density,
       CASE WHEN portion_basis IS NULL OR portion_basis NOT IN (SELECT basis FROM bases) THEN 'missing'
            WHEN portion_basis = basis THEN 'ok' ELSE 'doubtful' END AS status
FROM ranked WHERE n = 1
