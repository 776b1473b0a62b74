-- BMI moments by age band of the latest extract.
WITH m AS (
  SELECT DISTINCT person_id, age, height_cm, weight_kg FROM measurements WHERE snapshot = DATE '2021-06-01'
), b AS (
  SELECT age, CASE WHEN height_cm IS NULL OR height_cm = 0 OR weight_kg IS NULL THEN NULL
                   ELSE round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 END AS bmi
  FROM m
)
SELECT CASE WHEN age < 40 THEN 'under 40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
            WHEN age >= 60 THEN '60 and over' END AS age_band,
       count(*)::BIGINT AS n_people, count(bmi)::BIGINT AS n_bmi, avg(bmi) AS mean_bmi,
       CASE WHEN count(bmi) >= 2 THEN stddev_samp(bmi) END AS sd_bmi, min(bmi) AS min_bmi, max(bmi) AS max_bmi
FROM b GROUP BY 1
