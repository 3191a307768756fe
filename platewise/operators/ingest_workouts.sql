-- Session headers from raw nested logs: date given or local day of arrival, entry and set counts.
SELECT l.log_id AS workout_id, l.subject_id,
       coalesce(l.workout_date, CAST(timezone(coalesce(s.time_zone, 'Europe/Lisbon'), l.received_at) AS DATE)) AS workout_date,
       l.workout_type, l.location, l.notes, coalesce(l.skipped, false) AS skipped, l.skip_reason, l.energy_level,
       l.sleep_quality, l.split_day,
       CAST(CASE WHEN coalesce(l.skipped, false) THEN 0 ELSE coalesce(len(l.exercises), 0) END AS INTEGER) AS exercise_count,
       CAST(CASE WHEN coalesce(l.skipped, false) THEN 0
                 ELSE coalesce((SELECT sum(coalesce(len(x.series), 0)) FROM unnest(l.exercises) AS u(x)), 0) END AS INTEGER) AS set_count
FROM workout_logs l LEFT JOIN subjects s ON s.subject_id = l.subject_id
