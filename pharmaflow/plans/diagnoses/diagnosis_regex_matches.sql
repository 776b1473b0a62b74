-- Adult rows and patients whose stored code contains the unanchored, case-sensitive pattern.
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT patient_id)::BIGINT AS n_patients
FROM icd_diagnoses
WHERE regexp_matches(icd_code, '309.81|F43.10|F43.11|F43.12') AND age >= 18
