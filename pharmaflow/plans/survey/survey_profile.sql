-- One summary row per continuous variable, mean and SD rounded half away from zero.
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
  SELECT 'age' AS variable, age::DOUBLE AS value FROM r
  UNION ALL SELECT 'months_since_dx' AS variable, months_since_dx::DOUBLE AS value FROM r
  UNION ALL SELECT 'beck_anxiety' AS variable, beck_anxiety::DOUBLE AS value FROM r
  UNION ALL SELECT 'social_support' AS variable, social_support::DOUBLE AS value FROM r
), a AS (
  SELECT variable, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd,
         min(value) AS min, max(value) AS max, count(DISTINCT value)::BIGINT AS n_distinct
  FROM l GROUP BY variable
)
SELECT variable, round(mean::DECIMAL(38, 12), 2)::DOUBLE AS mean, round(sd::DECIMAL(38, 12), 2)::DOUBLE AS sd, min, max,
       CASE WHEN min IS NOT NULL THEN
         (CASE WHEN min = floor(min) THEN min::BIGINT::VARCHAR ELSE min::VARCHAR END) || '-' ||
         (CASE WHEN max = floor(max) THEN max::BIGINT::VARCHAR ELSE max::VARCHAR END) END AS range_label,
       n_distinct
FROM a
