-- The cohort lists of the latest extract, each under the name of its file.
WITH m AS (
  SELECT DISTINCT person_id, age, height_cm, weight_kg FROM measurements WHERE snapshot = (SELECT max(snapshot) FROM measurements)
), b AS (
  SELECT person_id, age,
         CASE WHEN height_cm IS NULL OR height_cm = 0 OR weight_kg IS NULL THEN NULL
              ELSE round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 END AS bmi
  FROM m
), q AS (
  SELECT 'Criteria_1' AS cohort, person_id FROM b WHERE bmi >= 30
  UNION ALL SELECT 'Criteria_2', person_id FROM b WHERE bmi >= 35
  UNION ALL SELECT 'Criteria_3', person_id FROM b WHERE bmi >= 30 AND age >= 60
  UNION ALL SELECT 'Criteria_4', person_id FROM b WHERE bmi >= 35 AND age >= 60
), c AS (
  SELECT DISTINCT person_id, phone_no, address FROM contact_info WHERE snapshot = (SELECT max(snapshot) FROM measurements)
)
SELECT q.cohort || '.csv' AS file_name, q.person_id, c.phone_no, c.address FROM q JOIN c ON q.person_id = c.person_id
