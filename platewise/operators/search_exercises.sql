-- Active catalog entries whose name or muscle group contains 'rem', first 20.
SELECT CAST(row_number() OVER (ORDER BY muscle_group ASC NULLS LAST, name, exercise_id) AS INTEGER) AS rank,
       exercise_id, name, muscle_group, equipment, difficulty
FROM exercises
WHERE is_active AND (lower(name) LIKE '%rem%' OR lower(coalesce(muscle_group, '')) LIKE '%rem%')
ORDER BY rank LIMIT 20
