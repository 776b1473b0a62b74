-- Every covariate within each outcome stratum: moments and box statistics, or counts per level.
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
  SELECT * FROM (SELECT stratum, age::DOUBLE AS age, months_since_dx::DOUBLE AS months_since_dx, beck_anxiety::DOUBLE AS beck_anxiety,
                  social_support::DOUBLE AS social_support FROM j)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (age, months_since_dx, beck_anxiety, social_support))
), q AS (
  SELECT stratum, variable, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_samp(value) AS sd,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY ALL
), w AS (
  SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
         count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
  FROM q JOIN l USING (stratum, variable) GROUP BY ALL
), k AS (
  SELECT * FROM (SELECT stratum, CASE WHEN alc_abuse = floor(alc_abuse) THEN alc_abuse::BIGINT::VARCHAR ELSE alc_abuse::VARCHAR END AS alc_abuse,
                  income_cat, ptsd_rx FROM j)
  UNPIVOT INCLUDE NULLS (level FOR variable IN (alc_abuse, income_cat, ptsd_rx))
), levels AS (SELECT DISTINCT variable, level FROM k WHERE level IS NOT NULL),
strata AS (SELECT stratum, variable, count(*) - count(level) AS n_missing, count(level) AS known FROM k GROUP BY ALL),
found AS (SELECT stratum, variable, level, count(*) AS n FROM k GROUP BY ALL)
SELECT stratum, variable, NULL::VARCHAR AS level, n::BIGINT AS n, n_missing::BIGINT AS n_missing, NULL::DOUBLE AS percent,
       mean, sd, q1, median, q3, whisker_low, whisker_high, n_outliers::BIGINT AS n_outliers FROM w
UNION ALL
SELECT stratum, variable, level, coalesce(n, 0), n_missing, 100.0 * coalesce(n, 0) / nullif(known, 0),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM strata JOIN levels USING (variable) LEFT JOIN found USING (stratum, variable, level)
