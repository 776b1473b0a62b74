-- Adult PTSD-coded rows of patients with more than one PTSD-coded row.
WITH c AS (SELECT * FROM icd_diagnoses WHERE upper(trim(icd_code)) IN ('309.81', 'F43.10', 'F43.11', 'F43.12'))
SELECT row_index, patient_id, icd_code, age FROM c
WHERE age >= 18 AND patient_id IN (SELECT patient_id FROM c GROUP BY patient_id HAVING count(*) > 1)
