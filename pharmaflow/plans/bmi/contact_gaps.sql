-- People of the latest extract in at least one risk cohort with no contact row in that extract.
WITH m AS (
  SELECT DISTINCT person_id, age, height_cm, weight_kg FROM measurements WHERE snapshot = DATE '2021-06-01'
), b AS (
  SELECT person_id, age,
         CASE WHEN height_cm IS NULL OR height_cm = 0 OR weight_kg IS NULL THEN NULL
              ELSE round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 END AS bmi
  FROM m
), p AS (
  SELECT person_id, bmi, age,
         list_filter([CASE WHEN bmi >= 30 THEN 'Criteria_1' END, CASE WHEN bmi >= 35 THEN 'Criteria_2' END,
                      CASE WHEN bmi >= 30 AND age >= 60 THEN 'Criteria_3' END,
                      CASE WHEN bmi >= 35 AND age >= 60 THEN 'Criteria_4' END], lambda x: x IS NOT NULL) AS cohorts
  FROM b
)
SELECT person_id, bmi, age, cohorts FROM p
WHERE len(cohorts) > 0
  AND person_id NOT IN (SELECT person_id FROM contact_info WHERE snapshot = DATE '2021-06-01')
