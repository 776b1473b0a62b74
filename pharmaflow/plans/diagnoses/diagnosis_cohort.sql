-- Adult rows and distinct patients with an exact PTSD code after trimming, case ignored.
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT patient_id)::BIGINT AS n_patients
FROM icd_diagnoses
WHERE upper(trim(icd_code)) IN ('309.81', 'F43.10', 'F43.11', 'F43.12') AND age >= 18
