-- Quartiles by linear interpolation, 1.5 IQR whiskers and outliers per outcome and variable.
WITH r AS (SELECT DISTINCT * FROM survey_responses),
c AS (
  SELECT uid, (coalesce((ptsd_q1 >= 2)::INTEGER, 0) + coalesce((ptsd_q2 >= 2)::INTEGER, 0) + coalesce((ptsd_q3 >= 2)::INTEGER, 0) + coalesce((ptsd_q4 >= 2)::INTEGER, 0) + coalesce((ptsd_q5 >= 2)::INTEGER, 0))::INTEGER AS cluster_b, (coalesce((ptsd_q6 >= 2)::INTEGER, 0) + coalesce((ptsd_q7 >= 2)::INTEGER, 0))::INTEGER AS cluster_c,
         (coalesce((ptsd_q8 >= 2)::INTEGER, 0) + coalesce((ptsd_q9 >= 2)::INTEGER, 0) + coalesce((ptsd_q10 >= 2)::INTEGER, 0) + coalesce((ptsd_q11 >= 2)::INTEGER, 0) + coalesce((ptsd_q12 >= 2)::INTEGER, 0) + coalesce((ptsd_q13 >= 2)::INTEGER, 0) + coalesce((ptsd_q14 >= 2)::INTEGER, 0))::INTEGER AS cluster_d, (coalesce((ptsd_q15 >= 2)::INTEGER, 0) + coalesce((ptsd_q16 >= 2)::INTEGER, 0) + coalesce((ptsd_q17 >= 2)::INTEGER, 0) + coalesce((ptsd_q18 >= 2)::INTEGER, 0) + coalesce((ptsd_q19 >= 2)::INTEGER, 0) + coalesce((ptsd_q20 >= 2)::INTEGER, 0))::INTEGER AS cluster_e,
         CASE WHEN phq_q9 > 0 THEN 1 ELSE 0 END AS srb
  FROM r
), s AS (
  SELECT uid, cluster_b, cluster_c, cluster_d, cluster_e,
         CASE WHEN cluster_b >= 1 AND cluster_c >= 1 AND cluster_d >= 1 AND cluster_e >= 1 THEN 1 ELSE 0 END AS ptsd_pos,
         CASE WHEN cluster_b >= 1 AND cluster_c >= 1 AND cluster_d >= 2 AND cluster_e >= 2 THEN 1 ELSE 0 END AS ptsd_pos_strict,
         srb
  FROM c
), sc AS (
  SELECT s.*, (CASE WHEN ptsd_pos = 1 THEN 'PTSD+' ELSE 'PTSD-' END) || '/' || (CASE WHEN srb = 1 THEN 'SRB+' ELSE 'SRB-' END) AS stratum
  FROM s
), j AS (SELECT sc.*, r.* EXCLUDE (uid) FROM sc JOIN r USING (uid))
, l AS (
  SELECT ptsd_pos, 'age' AS variable, age::DOUBLE AS value FROM j WHERE age IS NOT NULL
  UNION ALL SELECT ptsd_pos, 'months_since_dx' AS variable, months_since_dx::DOUBLE AS value FROM j WHERE months_since_dx IS NOT NULL
  UNION ALL SELECT ptsd_pos, 'beck_anxiety' AS variable, beck_anxiety::DOUBLE AS value FROM j WHERE beck_anxiety IS NOT NULL
  UNION ALL SELECT ptsd_pos, 'social_support' AS variable, social_support::DOUBLE AS value FROM j WHERE social_support IS NOT NULL
), q AS (
  SELECT ptsd_pos, variable, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY ALL
), w AS (
  SELECT q.ptsd_pos, q.variable, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN l USING (ptsd_pos, variable) GROUP BY ALL
), o AS (
  SELECT w.ptsd_pos, w.variable, count(*) FILTER (WHERE value < whisker_low OR value > whisker_high) AS n_outliers
  FROM w JOIN l USING (ptsd_pos, variable) GROUP BY ALL
)
SELECT ptsd_pos, variable, n::BIGINT AS n, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high, n_outliers::BIGINT AS n_outliers
FROM q JOIN w USING (ptsd_pos, variable) JOIN o USING (ptsd_pos, variable)
