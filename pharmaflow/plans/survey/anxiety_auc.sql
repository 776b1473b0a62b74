-- Concordance AUC of the anxiety score for the PTSD outcome, all pairs compared.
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
, v AS (SELECT ptsd_pos, beck_anxiety::DOUBLE AS x FROM j WHERE beck_anxiety IS NOT NULL),
pn AS (SELECT count(*) FILTER (WHERE ptsd_pos = 1) AS p, count(*) FILTER (WHERE ptsd_pos <> 1) AS n FROM v),
pairs AS (SELECT sum(CASE WHEN a.x > b.x THEN 1.0 WHEN a.x = b.x THEN 0.5 ELSE 0.0 END) AS w
          FROM v a JOIN v b ON a.ptsd_pos = 1 AND b.ptsd_pos <> 1)
SELECT p::BIGINT AS n_pos, n::BIGINT AS n_neg, CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END AS auc FROM pn, pairs
