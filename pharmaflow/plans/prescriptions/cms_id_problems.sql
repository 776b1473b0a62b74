-- Claims ids that do not normalize to nine digits, or whose number is absent from the primary feed.
WITH c AS (SELECT patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM cms_rx) GROUP BY patient_id),
n AS (SELECT patient_id, n, CASE WHEN regexp_full_match(replace(trim(patient_id), '-', ''), '[0-9]{9}')
                                 THEN replace(trim(patient_id), '-', '')::BIGINT END AS norm FROM c),
p AS (SELECT patient_id, n, CASE WHEN norm IS NULL THEN 'malformed'
                                  WHEN norm NOT IN (SELECT patient_id FROM va_rx) THEN 'not_in_va' END AS problem FROM n)
SELECT patient_id, problem, n::BIGINT AS n_rows FROM p WHERE problem IS NOT NULL
