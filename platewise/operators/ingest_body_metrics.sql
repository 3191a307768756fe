-- Measurements as entered, once per id, with waist filled from the waist circumference.
SELECT * REPLACE (coalesce(waist_cm, circ_waist_cm) AS waist_cm)
FROM (SELECT DISTINCT ON (measurement_id) * FROM body_metrics)
