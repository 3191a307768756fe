-- One catalog entry per lower-cased name: the entry with the lowest id.
SELECT DISTINCT ON (lower(name)) exercise_id, name, muscle_group, secondary_muscles, equipment, movement_pattern,
       difficulty, notes, is_active
FROM exercises ORDER BY lower(name), exercise_id
