-- Rows and distinct patients per code as recorded.
SELECT icd_code, count(*)::BIGINT AS n_rows, count(DISTINCT patient_id)::BIGINT AS n_patients FROM icd_diagnoses GROUP BY icd_code
