-- Days per patient on which the opioid MME of both feeds together reach 120, one row per prescription day.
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
), d AS (
  SELECT patient_id, feed, mme, unnest(range(visit_date, visit_date + duration_days, INTERVAL 1 DAY))::DATE AS day
  FROM rx WHERE opioid = 1 AND patient_id IS NOT NULL AND mme IS NOT NULL AND duration_days > 0
), pd AS (
  SELECT patient_id, day, round(sum(mme), 6) AS both_mme,
         round(coalesce(sum(mme) FILTER (WHERE feed = 'va'), 0), 6) AS va_mme,
         round(coalesce(sum(mme) FILTER (WHERE feed = 'cms'), 0), 6) AS cms_mme
  FROM d GROUP BY patient_id, day
)
SELECT patient_id, count(*)::BIGINT AS covered_days, count(*) FILTER (WHERE both_mme >= 120)::BIGINT AS over_days,
       count(*) FILTER (WHERE both_mme >= 120 AND va_mme < 120 AND cms_mme < 120)::BIGINT AS combined_only_days,
       max(both_mme) AS peak_mme, min(day) FILTER (WHERE both_mme >= 120) AS first_over_day
FROM pd GROUP BY patient_id
