-- For each raise call: week counter, threshold and level of its episode right after it.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM alert_events),
k AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'resolve' THEN 1 ELSE 0 END) OVER (
        PARTITION BY subject_id, nutrient ORDER BY seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
    FROM e
), t AS (
    SELECT event_id, subject_id, nutrient,
           CAST(row_number() OVER (PARTITION BY subject_id, nutrient, k ORDER BY seq, event_id) AS INTEGER) AS weeks_below,
           CAST(CASE nutrient WHEN 'zinco_mg' THEN 2 WHEN 'potassio_mg' THEN 2 WHEN 'vitamina_c_mg' THEN 2
                              WHEN 'vitamina_d_mcg' THEN 5 WHEN 'vitamina_b12_mcg' THEN 6 ELSE 3 END AS INTEGER) AS escalation_threshold
    FROM k WHERE action = 'raise'
)
SELECT *, CASE WHEN weeks_below >= escalation_threshold + 2 THEN 'encaminhar'
               WHEN weeks_below >= escalation_threshold THEN 'red_flag'
               WHEN weeks_below >= 2 THEN 'reforco' ELSE 'sugestao' END AS escalation_level
FROM t
