-- Codes whose searched description contains 'mental', case mattering.
SELECT code, version, description FROM (
  SELECT code, version, CASE WHEN version = 10 THEN long_descr WHEN version = 9 THEN short_descr END AS description
  FROM icd_codes)
WHERE contains(description, 'mental')
