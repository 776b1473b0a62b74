-- Every distinct medication spelling per feed with its ingredient.
WITH dict(k, v) AS (
  VALUES ('buprenorphine', 'buprenorphine'), ('buprenorphine tablet', 'buprenorphine'), ('bupernorphine', 'buprenorphine'),
         ('butorphanol', 'butorphanol'), ('dihydrocodeine', 'dihydrocodeine'),
         ('dihydrocodeine-acetaminophin-caff', 'dihydrocodeine'), ('tramadol', 'tramadol'), ('tramadol hcl', 'tramadol'),
         ('gabapentin', 'gabapentin'), ('ibuprofen', 'ibuprofen'), ('acetaminophen', 'acetaminophen')
), u AS (
  SELECT 'va' AS feed, patient_id, visit_date, medication, dose, dose_unit, duration, duration_unit
  FROM (SELECT DISTINCT * FROM va_rx)
  UNION ALL
  SELECT 'cms', CASE WHEN regexp_full_match(replace(trim(patient_id), '-', ''), '[0-9]{9}')
                     THEN replace(trim(patient_id), '-', '')::BIGINT END,
         visit_date, medication, dose, dose_unit, duration, duration_unit
  FROM (SELECT DISTINCT * FROM cms_rx)
), h AS (
  SELECT u.*, coalesce(dict.v, u.medication) AS ingredient FROM u LEFT JOIN dict ON dict.k = lower(trim(u.medication))
), rx0 AS (
  SELECT feed, patient_id, visit_date, medication, ingredient,
         CASE WHEN ingredient IN ('buprenorphine', 'butorphanol', 'dihydrocodeine', 'tramadol') THEN 1 ELSE 0 END AS opioid,
         CASE lower(trim(dose_unit)) WHEN 'mg' THEN dose WHEN 'mcg' THEN dose / 1000.0 END AS dose_mg,
         (CASE lower(trim(duration_unit)) WHEN 'day' THEN duration WHEN 'week' THEN duration * 7
              WHEN 'month' THEN duration * 30 END)::INTEGER AS duration_days
  FROM h
), rx AS (
  SELECT rx0.*, CASE ingredient WHEN 'buprenorphine' THEN dose_mg * 30.0 WHEN 'butorphanol' THEN dose_mg * 7.0
                     WHEN 'dihydrocodeine' THEN dose_mg * 0.25 WHEN 'tramadol' THEN dose_mg * 0.1 ELSE 0.0 END AS mme
  FROM rx0
)
, s AS (
  SELECT 'va' AS feed, medication, count(*) AS n FROM (SELECT DISTINCT * FROM va_rx) GROUP BY medication
  UNION ALL SELECT 'cms', medication, count(*) FROM (SELECT DISTINCT * FROM cms_rx) GROUP BY medication
)
SELECT feed, s.medication, n::BIGINT AS n_rows, coalesce(dict.v, s.medication) AS ingredient,
       CASE WHEN coalesce(dict.v, s.medication) IN ('buprenorphine', 'butorphanol', 'dihydrocodeine', 'tramadol') THEN 1 ELSE 0 END AS opioid,
       dict.k IS NOT NULL AS mapped
FROM s LEFT JOIN dict ON dict.k = lower(trim(s.medication))
