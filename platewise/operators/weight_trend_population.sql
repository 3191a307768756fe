-- Per week ending on Sundays 2026-01-04..2026-06-28: subjects gaining, losing or stable over the trailing 28 days.
WITH we AS (
    SELECT CAST(g.d AS DATE) AS week_end
    FROM generate_series(TIMESTAMP '2026-01-04', TIMESTAMP '2026-06-28', INTERVAL 7 DAY) AS g(d)
), r AS (
    SELECT subject_id, measurement_date, CAST(weight_kg AS DOUBLE) AS y FROM body_metrics WHERE weight_kg IS NOT NULL
), j AS (
    SELECT we.week_end, r.subject_id, r.measurement_date, r.y, CAST(r.measurement_date - we.week_end AS DOUBLE) AS x
    FROM we JOIN r ON r.measurement_date BETWEEN we.week_end - 27 AND we.week_end
), s AS (
    SELECT week_end, subject_id, 7 * regr_slope(y, x) AS slope, count(DISTINCT measurement_date) AS dates
    FROM j GROUP BY week_end, subject_id
)
SELECT week_end, count(*) AS subjects, count(*) FILTER (WHERE round(slope, 6) > 0.1) AS gaining,
       count(*) FILTER (WHERE round(slope, 6) < -0.1) AS losing,
       count(*) FILTER (WHERE round(slope, 6) BETWEEN -0.1 AND 0.1) AS stable,
       avg(slope) AS mean_slope_kg_per_week
FROM s WHERE dates >= 2 GROUP BY week_end
