-- BMI per distinct (person_id, snapshot), rounded half to even on the value times 100.
SELECT person_id, snapshot, age, height_cm, weight_kg,
       CASE WHEN height_cm IS NULL OR height_cm = 0 OR weight_kg IS NULL THEN NULL
            ELSE round_even(weight_kg / pow(height_cm / 100.0, 2) * 100.0, 0) / 100.0 END AS bmi
FROM (SELECT DISTINCT * FROM measurements)
