-- Open episodes as of 2026-06-30, most severe first, then longest running, then nutrient.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM alert_events WHERE event_date <= DATE '2026-06-30'),
k AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'resolve' THEN 1 ELSE 0 END) OVER (
        PARTITION BY subject_id, nutrient ORDER BY seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
    FROM e
), r AS (
    SELECT subject_id, nutrient, k, count(*) AS weeks_below,
           arg_min(event_date, (seq, event_id)) AS first_flagged_at,
           arg_max({'s': suggestion, 'd': event_date}, (seq, event_id)) AS last
    FROM k WHERE action = 'raise' GROUP BY subject_id, nutrient, k
), c AS (
    SELECT subject_id, nutrient, k, event_date AS resolved_at FROM k WHERE action = 'resolve'
), ep AS (
    SELECT r.subject_id, r.nutrient,
           CAST(row_number() OVER (PARTITION BY r.subject_id, r.nutrient ORDER BY r.k) AS INTEGER) AS episode,
           r.first_flagged_at, CAST(r.weeks_below AS INTEGER) AS weeks_below,
           CAST(CASE r.nutrient WHEN 'zinco_mg' THEN 2 WHEN 'potassio_mg' THEN 2 WHEN 'vitamina_c_mg' THEN 2
                                WHEN 'vitamina_d_mcg' THEN 5 WHEN 'vitamina_b12_mcg' THEN 6 ELSE 3 END AS INTEGER) AS escalation_threshold,
           r.last.s AS last_suggestion, r.last.d AS last_reviewed_at, c.resolved_at, c.resolved_at IS NULL AS is_active
    FROM r LEFT JOIN c ON c.subject_id = r.subject_id AND c.nutrient = r.nutrient AND c.k = r.k
), episodes AS (
    SELECT subject_id, nutrient, episode, first_flagged_at, weeks_below, escalation_threshold,
           CASE WHEN weeks_below >= escalation_threshold + 2 THEN 'encaminhar'
                WHEN weeks_below >= escalation_threshold THEN 'red_flag'
                WHEN weeks_below >= 2 THEN 'reforco' ELSE 'sugestao' END AS escalation_level,
           last_suggestion, last_reviewed_at, resolved_at, is_active
    FROM ep
)
SELECT subject_id,
       CAST(row_number() OVER (PARTITION BY subject_id ORDER BY
            CASE escalation_level WHEN 'encaminhar' THEN 0 WHEN 'red_flag' THEN 1 WHEN 'reforco' THEN 2 ELSE 3 END,
            weeks_below DESC, nutrient) AS INTEGER) AS rank,
       nutrient, weeks_below, escalation_level, escalation_threshold, last_suggestion, first_flagged_at, last_reviewed_at
FROM episodes WHERE is_active
