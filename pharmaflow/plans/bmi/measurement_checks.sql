-- Missing values and repeated person ids per table, snapshot and column.
WITH mk AS (
  SELECT snapshot, person_id, count(*) AS c FROM measurements GROUP BY ALL
), ms AS (
  SELECT snapshot, sum(c) AS n_rows, count(*) AS n_keys, count(*) FILTER (WHERE c > 1) AS n_repeated_keys FROM mk GROUP BY ALL
), mn AS (
  SELECT snapshot, count(*) FILTER (WHERE person_id IS NULL) AS person_id, count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE height_cm IS NULL) AS height_cm, count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg
  FROM measurements GROUP BY ALL
), ck AS (
  SELECT snapshot, person_id, count(*) AS c FROM contact_info GROUP BY ALL
), cs AS (
  SELECT snapshot, sum(c) AS n_rows, count(*) AS n_keys, count(*) FILTER (WHERE c > 1) AS n_repeated_keys FROM ck GROUP BY ALL
), cn AS (
  SELECT snapshot, count(*) FILTER (WHERE person_id IS NULL) AS person_id, count(*) FILTER (WHERE phone_no IS NULL) AS phone_no,
         count(*) FILTER (WHERE address IS NULL) AS address
  FROM contact_info GROUP BY ALL
), m_long AS (
  UNPIVOT mn ON person_id, age, height_cm, weight_kg INTO NAME column_name VALUE n_null
), c_long AS (
  UNPIVOT cn ON person_id, phone_no, address INTO NAME column_name VALUE n_null
)
SELECT 'measurements' AS table_name, ms.snapshot, column_name, n_rows::BIGINT AS n_rows, n_null::BIGINT AS n_null,
       n_keys::BIGINT AS n_keys, n_repeated_keys::BIGINT AS n_repeated_keys
FROM ms JOIN m_long USING (snapshot)
UNION ALL
SELECT 'contact_info', cs.snapshot, column_name, n_rows::BIGINT, n_null::BIGINT, n_keys::BIGINT, n_repeated_keys::BIGINT
FROM cs JOIN c_long USING (snapshot)
