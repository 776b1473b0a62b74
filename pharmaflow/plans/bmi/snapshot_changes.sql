-- Status of every person between the 2021-03-01 and 2021-06-01 extracts.
WITH o AS (SELECT DISTINCT person_id, age, height_cm, weight_kg FROM measurements WHERE snapshot = DATE '2021-03-01'),
     n AS (SELECT DISTINCT person_id, age, height_cm, weight_kg FROM measurements WHERE snapshot = DATE '2021-06-01'),
     j AS (
  SELECT coalesce(o.person_id, n.person_id) AS person_id, o.person_id IS NOT NULL AS in_old, n.person_id IS NOT NULL AS in_new,
         list_filter([CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
                      CASE WHEN o.height_cm IS DISTINCT FROM n.height_cm THEN 'height_cm' END,
                      CASE WHEN o.weight_kg IS DISTINCT FROM n.weight_kg THEN 'weight_kg' END], lambda x: x IS NOT NULL) AS d
  FROM o FULL JOIN n ON o.person_id = n.person_id
)
SELECT person_id,
       CASE WHEN NOT in_old THEN 'new' WHEN NOT in_new THEN 'dropped' WHEN len(d) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN in_old AND in_new THEN d ELSE []::VARCHAR[] END AS changed_columns
FROM j
