-- Per subject: last measurement on or before 2026-06-30 and never/overdue/fine.
WITH l AS (
    SELECT subject_id, max(measurement_date) AS last_date FROM body_metrics
    WHERE measurement_date <= DATE '2026-06-30' GROUP BY subject_id
)
SELECT s.subject_id, l.last_date, CAST(DATE '2026-06-30' - l.last_date AS INTEGER) AS days_since,
       CASE WHEN l.last_date IS NULL THEN 'never' WHEN DATE '2026-06-30' - l.last_date > 7 THEN 'overdue' ELSE 'fine' END AS status
FROM subjects s LEFT JOIN l ON l.subject_id = s.subject_id
