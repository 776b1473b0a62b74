-- Primary-feed ids in claims style, marked when some claims id normalizes to the same number.
WITH c AS (SELECT DISTINCT replace(trim(patient_id), '-', '')::BIGINT AS id FROM cms_rx
           WHERE regexp_full_match(replace(trim(patient_id), '-', ''), '[0-9]{9}'))
SELECT v.patient_id,
       substr(lpad(v.patient_id::VARCHAR, 9, '0'), 1, 3) || '-' || substr(lpad(v.patient_id::VARCHAR, 9, '0'), 4, 2) || '-'
         || substr(lpad(v.patient_id::VARCHAR, 9, '0'), 6, 4) AS formatted_id,
       v.patient_id IN (SELECT id FROM c) AS in_cms
FROM (SELECT DISTINCT patient_id FROM va_rx) v
