-- Per subject and Monday-to-Sunday week of stored summaries: presence, means, training days.
SELECT subject_id, CAST(date_trunc('week', summary_date) AS DATE) + 6 AS week_end,
       CAST(count(*) AS INTEGER) AS days_present,
       avg(CAST(coalesce(total_calories, 0) AS DOUBLE)) AS mean_calories,
       avg(CAST(coalesce(total_calories, 0) AS DOUBLE)) * 100.0 / 1721.0 AS pct_calories,
       avg(CAST(coalesce(total_protein_g, 0) AS DOUBLE)) AS mean_protein_g,
       CAST(count(*) FILTER (WHERE trained) AS INTEGER) AS days_trained,
       avg(CAST(coalesce(adherence_pct, 0) AS DOUBLE)) AS mean_adherence_pct
FROM daily_summaries GROUP BY ALL
