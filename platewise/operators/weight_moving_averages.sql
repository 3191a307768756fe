-- Trailing 7- and 14-day mean of every weight row per subject and probe day of June 2026.
WITH w AS (
    SELECT subject_id, measurement_date, weight_kg FROM body_metrics WHERE weight_kg IS NOT NULL
), subj AS (
    SELECT DISTINCT subject_id FROM w
), cal AS (
    SELECT subj.subject_id, CAST(g.day AS DATE) AS day
    FROM subj, generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) AS g(day)
), a AS (
    SELECT cal.subject_id, cal.day,
           count(w.weight_kg) FILTER (WHERE w.measurement_date > cal.day - 7) AS n7,
           sum(CAST(w.weight_kg AS DOUBLE)) FILTER (WHERE w.measurement_date > cal.day - 7) AS s7,
           count(w.weight_kg) AS n14, sum(CAST(w.weight_kg AS DOUBLE)) AS s14
    FROM cal LEFT JOIN w ON w.subject_id = cal.subject_id AND w.measurement_date BETWEEN cal.day - 13 AND cal.day
    GROUP BY cal.subject_id, cal.day
)
SELECT subject_id, day, CAST(n7 AS INTEGER) AS n_7d, CASE WHEN n7 >= 2 THEN s7 / n7 END AS avg_7d,
       CAST(n14 AS INTEGER) AS n_14d, CASE WHEN n14 >= 3 THEN s14 / n14 END AS avg_14d
FROM a
