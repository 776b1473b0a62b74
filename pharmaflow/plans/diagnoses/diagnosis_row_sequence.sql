-- Position of each row among its patient's rows in row_index order, and the patient's row count.
SELECT row_index, patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY row_index)::INTEGER AS position,
       count(*) OVER (PARTITION BY patient_id)::BIGINT AS n_patient_rows
FROM icd_diagnoses
