-- Cohort lists of the first and the latest extract compared as multisets, one verdict per cohort.
WITH m AS (
  SELECT DISTINCT person_id, snapshot, age, height_cm, weight_kg FROM measurements
), b AS (
  SELECT person_id, snapshot, age,
         CASE WHEN height_cm IS NULL OR height_cm = 0 OR weight_kg IS NULL THEN NULL
              ELSE round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 END AS bmi
  FROM m
), q AS (
  SELECT 'Criteria_1' AS cohort, person_id, snapshot FROM b WHERE bmi >= 30
  UNION ALL SELECT 'Criteria_2', person_id, snapshot FROM b WHERE bmi >= 35
  UNION ALL SELECT 'Criteria_3', person_id, snapshot FROM b WHERE bmi >= 30 AND age >= 60
  UNION ALL SELECT 'Criteria_4', person_id, snapshot FROM b WHERE bmi >= 35 AND age >= 60
), c AS (
  SELECT DISTINCT person_id, snapshot, phone_no, address FROM contact_info
), r AS (
  SELECT q.snapshot, q.cohort, q.person_id, c.phone_no, c.address
  FROM q JOIN c ON q.person_id = c.person_id AND q.snapshot = c.snapshot
  WHERE q.person_id IS NOT NULL
), ca AS (
  SELECT cohort, person_id, phone_no, address, count(*) AS n FROM r WHERE snapshot = DATE '2021-03-01' GROUP BY ALL
), cb AS (
  SELECT cohort, person_id, phone_no, address, count(*) AS n FROM r WHERE snapshot = DATE '2021-06-01' GROUP BY ALL
), j AS (
  SELECT coalesce(ca.cohort, cb.cohort) AS cohort, coalesce(ca.n, 0) AS na, coalesce(cb.n, 0) AS nb
  FROM ca FULL JOIN cb ON ca.cohort = cb.cohort AND ca.person_id = cb.person_id
       AND ca.phone_no IS NOT DISTINCT FROM cb.phone_no AND ca.address IS NOT DISTINCT FROM cb.address
), g AS (
  SELECT cohort, sum(na) AS rows_a, sum(nb) AS rows_b, sum(greatest(na - nb, 0)) AS only_a,
         sum(greatest(nb - na, 0)) AS only_b
  FROM j GROUP BY cohort
), names AS (
  SELECT * FROM (VALUES ('Criteria_1'), ('Criteria_2'), ('Criteria_3'), ('Criteria_4')) t(cohort)
)
SELECT names.cohort,
       CASE WHEN coalesce(only_a, 0) = 0 AND coalesce(only_b, 0) = 0 THEN 'match'
            WHEN coalesce(rows_a, 0) <> coalesce(rows_b, 0) THEN 'row_count' ELSE 'values' END AS verdict,
       coalesce(rows_a, 0)::BIGINT AS rows_a, coalesce(rows_b, 0)::BIGINT AS rows_b,
       coalesce(only_a, 0)::BIGINT AS only_a, coalesce(only_b, 0)::BIGINT AS only_b
FROM names LEFT JOIN g ON names.cohort = g.cohort
