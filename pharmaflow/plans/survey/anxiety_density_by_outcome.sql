-- Gaussian kernel density of the anxiety score per PTSD outcome, 200 points from min to max.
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
st AS (SELECT ptsd_pos, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v GROUP BY ptsd_pos),
p AS (SELECT ptsd_pos, n, sd * pow(n, -0.2) AS h, lo, hi, (hi - lo) / 199.0 AS step FROM st WHERE n >= 2 AND sd > 0),
g AS (SELECT ptsd_pos, i + 1 AS point_no, CASE WHEN i = 199 THEN hi ELSE lo + i * step END AS x, n, h FROM p, range(0, 200) t(i))
SELECT g.ptsd_pos::INTEGER AS ptsd_pos, point_no::INTEGER AS point_no, g.x,
       sum(exp(-pow(g.x - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.ptsd_pos = v.ptsd_pos GROUP BY g.ptsd_pos, point_no, g.x, n, h
